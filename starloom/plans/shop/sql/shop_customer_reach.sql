WITH homes AS (SELECT customer_id, unnest(['', region, region]) AS region, unnest(['', '', city]) AS city FROM shop_dim_customer),
by_period AS (
    SELECT *, unnest(['', strftime(order_date, '%Y-Q') || quarter(order_date), if(isodow(order_date) > 5, 'weekend', 'weekday')]) AS period_label
    FROM shop_sales_wide
),
filtered AS (
    SELECT customer_id, order_id, total_amount, period_label, unnest(['', category]) AS category FROM by_period
    UNION ALL SELECT customer_id, NULL, NULL, '', '' FROM shop_dim_customer
),
cells AS (
    SELECT region, city, period_label, category, customer_count, count(DISTINCT if(order_id IS NULL, NULL, customer_id)) AS buyer_count,
           count(DISTINCT order_id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY region, city) AS customer_count FROM homes) JOIN filtered USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (order_count, revenue), quotient(100 * buyer_count, customer_count) AS buyer_pct, order_count, revenue,
       quotient(revenue, order_count)::DECIMAL(28,2) AS basket
FROM cells
