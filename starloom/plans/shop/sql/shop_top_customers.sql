SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY revenue DESC, full_name, customer_city)::INT AS place_no,
       * EXCLUDE (list_name)
FROM (
    SELECT unnest(['all', 'home_city']) AS list_name, full_name, customer_city,
           count(DISTINCT customer_id) AS customer_count, cents(sum(total_amount)) AS revenue
    FROM shop_sales_wide
    GROUP BY full_name, customer_city
)
WHERE list_name = 'all' OR customer_city = 'Zelmara'
QUALIFY place_no <= 10
