WITH arrivals AS (SELECT order_id, min(landed_at) AS ordered_at FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, ordered_at::DATE AS ordered_on, p.row_no IS NOT NULL AS is_paid, p.row_no AS payment_row_no, amount_paid,
       (epoch_us(landed_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds
FROM arrivals o
LEFT JOIN (SELECT * FROM shop_payments WHERE match_key(payment_status) IN ('paid', 'done', 'ok')) p
       ON p.order_id = o.order_id AND landed_at BETWEEN ordered_at - INTERVAL 168 HOUR AND ordered_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY landed_at, p.row_no) = 1
