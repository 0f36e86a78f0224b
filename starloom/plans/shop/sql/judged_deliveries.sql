-- Every raw delivery with its dates as written and the reason for its removal, if any.
SELECT d.row_no, d.order_id, delivery_id, p.city, p.region, or_unknown(shipping_company) AS carrier, order_date,
       read_date(shipped_date) AS shipped_on, read_date(delivered_date) AS delivered_on,
       CASE WHEN match_key(delivery_status) IN ('livre', 'delivered') THEN 'delivered'
            WHEN match_key(delivery_status) = 'in transit' THEN 'in_transit'
            WHEN match_key(delivery_status) = 'delayed' THEN 'delayed'
            WHEN match_key(delivery_status) IN ('failed', 'ko') THEN 'failed' ELSE 'unknown' END AS status,
       CASE WHEN o.order_id IS NULL THEN 'orphan_delivery'
            WHEN d.row_no > min(d.row_no) OVER (PARTITION BY d.order_id) THEN 'duplicate_delivery_order' END AS removal
FROM shop_deliveries d
JOIN standard_place_names p ON p.source = 'delivery' AND p.row_no = d.row_no
LEFT JOIN shop_clean_orders o ON o.order_id = d.order_id
