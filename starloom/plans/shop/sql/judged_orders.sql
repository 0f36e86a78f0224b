-- Every raw order row with its cleaned values and the reason for its removal, if any.
WITH typed AS (
    SELECT row_no, order_id, customer_id, read_date(order_date) AS ordered_on, match_key(order_status) AS status_key,
           coalesce(total_amount, 0)::DECIMAL(12,2) AS source_total_amount, landed_at,
           CASE WHEN NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
                WHEN ordered_on IS NULL THEN 'invalid_order_date' END AS defect
    FROM shop_orders o
)
SELECT *,
       if(order_id IS NULL OR row_no > min(row_no) FILTER (defect IS NULL) OVER (PARTITION BY order_id),
          'duplicate_order', defect) AS removal,
       CASE WHEN status_key IN ('done', 'ok', 'completed', 'livre') THEN 'completed'
            WHEN status_key IN ('cancel', 'cancelled', 'annule') THEN 'cancelled'
            WHEN status_key = 'pending' THEN 'pending'
            WHEN status_key IN ('return', 'returned') THEN 'returned'
            WHEN status_key IN ('failed', 'ko') THEN 'failed' ELSE 'unknown' END AS order_status
FROM typed
