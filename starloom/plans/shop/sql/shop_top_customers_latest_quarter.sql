SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INT AS place_no, *
FROM (
    SELECT customer_id, full_name, year(order_date)::INT AS "year", quarter(order_date)::INT AS "quarter",
           count(DISTINCT order_id) AS order_count, cents(sum(total_amount)) AS revenue
    FROM shop_sales_wide
    WHERE customer_city = 'Zelmara'
      AND date_trunc('quarter', order_date) = (SELECT date_trunc('quarter', max(full_date)) FROM shop_dim_date)
    GROUP BY ALL
)
QUALIFY place_no <= 10
