SELECT cents(sum(total_amount)) AS revenue, count(DISTINCT order_id) AS order_count,
       (SELECT count(*) FROM shop_dim_customer) AS customer_count, quotient(revenue, order_count) AS basket,
       count(*) FILTER (is_returned = 1) AS returned_lines, quotient(100 * returned_lines, count(*)) AS return_pct,
       quotient(sum(delivery_delay_days), count(delivery_delay_days)) AS avg_delay_days,
       cents(sum(refund_amount)) AS refunds, sum(quantity)::BIGINT AS quantity_sold,
       cents(sum(total_amount) FILTER (is_ramadan = 1)) AS ramadan_revenue,
       quotient(100 * count(*) FILTER (delivery_status = 'failed'), count(*)) AS failure_pct
FROM shop_sales_wide
