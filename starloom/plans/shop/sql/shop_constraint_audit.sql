WITH cells(table_name, column_name, content) AS (
    SELECT 'shop_customers', unnest(['customer_id', 'full_name', 'email']), unnest([customer_id::TEXT, full_name, email])
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', unnest(['product_id', 'product_name', 'category', 'sub_category']),
           unnest([product_id::TEXT, product_name, category, sub_category])
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', unnest(['order_id', 'customer_id', 'order_status']),
           unnest([order_id::TEXT, customer_id::TEXT, order_status])
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', unnest(['order_item_id', 'order_id', 'product_id']),
           unnest([order_item_id, order_id, product_id])::TEXT
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_payments', unnest(['payment_id', 'order_id', 'payment_method']),
           unnest([payment_id::TEXT, order_id::TEXT, payment_method])
    FROM shop_payments
    UNION ALL
    SELECT 'shop_deliveries', unnest(['delivery_id', 'order_id']), unnest([delivery_id, order_id])::TEXT FROM shop_deliveries
    UNION ALL
    SELECT 'shop_returns', unnest(['return_id', 'order_id', 'product_id', 'return_reason']),
           unnest([return_id::TEXT, order_id::TEXT, product_id::TEXT, return_reason])
    FROM shop_returns
), own_ids(table_name, column_name) AS (
    VALUES ('shop_customers', 'customer_id'), ('shop_products', 'product_id'), ('shop_orders', 'order_id'),
           ('shop_order_items', 'order_item_id'), ('shop_payments', 'payment_id'), ('shop_deliveries', 'delivery_id'),
           ('shop_returns', 'return_id')
), foreign_keys(table_name, column_name) AS (
    VALUES ('shop_orders', 'customer_id'), ('shop_order_items', 'order_id'), ('shop_order_items', 'product_id'),
           ('shop_payments', 'order_id'), ('shop_deliveries', 'order_id'), ('shop_returns', 'order_id'),
           ('shop_returns', 'product_id')
), mandatory(table_name, column_name) AS (
    VALUES ('shop_customers', 'full_name'), ('shop_products', 'product_name'), ('shop_products', 'category'),
           ('shop_products', 'sub_category'), ('shop_orders', 'order_status'), ('shop_payments', 'payment_method')
    UNION ALL FROM own_ids UNION ALL FROM foreign_keys
), limits(table_name, column_name, longest) AS (
    VALUES ('shop_customers', 'full_name', 150), ('shop_customers', 'email', 150), ('shop_products', 'product_name', 180),
           ('shop_returns', 'return_reason', 120)
), known AS (
    SELECT DISTINCT column_name, content, true AS found FROM cells SEMI JOIN own_ids USING (table_name, column_name)
)
SELECT table_name, column_name, 'not_null' AS rule_name, count(c.table_name) FILTER (coalesce(content, '') = '') AS violations
FROM mandatory LEFT JOIN cells c USING (table_name, column_name) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'unique', count(content) - count(DISTINCT content)
FROM own_ids LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(content) - count(found)
FROM foreign_keys LEFT JOIN cells USING (table_name, column_name) LEFT JOIN known USING (column_name, content) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'max_length', count(*) FILTER (length(content) > longest)
FROM limits LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2
