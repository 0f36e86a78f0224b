SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY sum(total_amount) DESC, member)::INT AS place_no,
       member, cents(sum(total_amount)) AS revenue
FROM (UNPIVOT (SELECT region, city, full_name, total_amount FROM shop_sales_wide)
      ON region, city, full_name INTO NAME list_name VALUE member)
GROUP BY list_name, member
QUALIFY place_no <= if(list_name = 'region', 8, 10)
