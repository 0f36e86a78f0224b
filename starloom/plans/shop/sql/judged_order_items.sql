-- Every raw order line with the reason for its removal, if any.
WITH tested AS (
    SELECT *,
           CASE WHEN NOT EXISTS (SELECT 1 FROM shop_clean_orders o WHERE o.order_id = i.order_id)
                  OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) THEN 'orphan_order_item'
                WHEN coalesce(quantity, 0) <= 0 THEN 'invalid_quantity'
                WHEN coalesce(unit_price, 0) <= 0 OR unit_price > 50000 THEN 'invalid_unit_price' END AS defect
    FROM shop_order_items i
)
SELECT *, if(order_item_id IS NULL OR row_no > min(row_no) FILTER (defect IS NULL) OVER (PARTITION BY order_item_id),
             'duplicate_order_item', defect) AS removal
FROM tested
