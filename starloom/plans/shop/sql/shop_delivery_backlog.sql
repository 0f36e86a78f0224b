WITH days AS (
    SELECT coalesce(shipping_company, 'Unknown') AS shipping_company, coalesce(delivery_region, 'Unknown') AS delivery_region,
           order_date, delivered_date, unnest(range(0, least(delivered_date, DATE '2026-05-26') - order_date + 1))::INT AS age
    FROM shop_clean_orders LEFT JOIN shop_clean_deliveries USING (order_id)
    WHERE order_status NOT IN ('cancelled', 'failed') AND coalesce(delivery_status, '') != 'failed'
)
SELECT order_date + age AS snapshot_date, shipping_company, delivery_region, count(*) FILTER (age = 0) AS placed,
       count(*) FILTER (NOT is_open) AS delivered, count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND age >= 7) AS overdue_orders, max(age) FILTER (is_open) AS oldest_days
FROM (SELECT *, coalesce(order_date + age < delivered_date, true) AS is_open FROM days)
GROUP BY ALL
