-- The question that the explorer answers when it is given none.
SELECT strftime(order_date, '%Y-Q') || quarter(order_date) AS quarter_label, region, category, payment_method,
       cents(sum(total_amount)) AS revenue, count(DISTINCT order_id) AS order_count, quotient(revenue, order_count) AS basket,
       quotient(100 * sum(is_returned), count(*)) AS return_pct,
       quotient(sum(delivery_delay_days), count(delivery_delay_days)) AS avg_delay_days
FROM sold_lines
GROUP BY 1, 2, 3, 4
