-- Every raw payment with its standard status and the reason for its removal, if any.
SELECT p.*,
       CASE WHEN o.order_id IS NULL THEN 'orphan_payment'
            WHEN row_no > min(row_no) OVER (PARTITION BY p.order_id) THEN 'duplicate_payment_order' END AS removal,
       CASE WHEN match_key(payment_status) IN ('paid', 'done', 'ok') THEN 'paid'
            WHEN match_key(payment_status) = 'pending' THEN 'pending'
            WHEN match_key(payment_status) IN ('failed', 'ko') THEN 'failed' ELSE 'unknown' END AS status
FROM shop_payments p
LEFT JOIN shop_clean_orders o ON o.order_id = p.order_id
