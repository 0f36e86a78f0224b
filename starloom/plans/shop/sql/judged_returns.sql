-- Every raw return with the reason for its removal, if any.
WITH tested AS (
    SELECT *, EXISTS (SELECT 1 FROM shop_clean_orders o WHERE o.order_id = r.order_id)
              AND EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = r.product_id) AS has_parents
    FROM shop_returns r
)
SELECT *,
       CASE WHEN return_id IS NULL OR row_no > min(row_no) FILTER (has_parents) OVER (PARTITION BY return_id)
                THEN 'duplicate_return'
            WHEN NOT has_parents THEN 'orphan_return' END AS removal
FROM tested
