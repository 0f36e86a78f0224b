-- Each table's rows as JSON. The extra row of nulls keeps the columns of an empty table in the audit.
WITH records(table_name, record, is_row) AS (
    SELECT 'dim_customer', to_json(t), n IS NULL FROM shop_dim_customer t FULL JOIN range(1) extra(n) ON false
    UNION ALL SELECT 'dim_product', to_json(t), n IS NULL FROM shop_dim_product t FULL JOIN range(1) extra(n) ON false
    UNION ALL SELECT 'dim_date', to_json(t), true FROM shop_dim_date t
    UNION ALL SELECT 'dim_region', to_json(t), true FROM shop_dim_region t
    UNION ALL SELECT 'dim_payment', to_json(t), true FROM shop_dim_payment t
    UNION ALL SELECT 'dim_delivery', to_json(t), true FROM shop_dim_delivery t
    UNION ALL SELECT 'fact_sales', to_json(t), n IS NULL FROM shop_fact_sales t FULL JOIN range(1) extra(n) ON false
), cells AS (
    SELECT table_name, is_row, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS content FROM records
), limits(column_name, longest) AS (
    VALUES ('full_name', 150), ('city', 80), ('region', 120), ('product_name', 180), ('category', 60),
           ('sub_category', 80), ('brand', 80), ('supplier', 100), ('payment_method', 50), ('shipping_company', 80),
           ('delivery_city', 80), ('delivery_region', 120), ('return_reason', 120)
), natural_keys(table_name, key_columns) AS (
    VALUES ('dim_customer', ['customer_id']), ('dim_product', ['product_id']), ('dim_date', ['full_date']),
           ('dim_region', ['city', 'region']), ('dim_payment', ['payment_method', 'payment_status']),
           ('dim_delivery', ['delivery_status', 'shipping_company', 'delivery_city', 'delivery_region']),
           ('fact_sales', ['order_item_id'])
), keys AS (
    SELECT *, table_name = 'fact_sales' AND column_name <> 'sales_key' AS is_foreign FROM cells WHERE suffix(column_name, '_key')
)
SELECT table_name, column_name, 'not_null' AS rule_name, count(*) FILTER (is_row AND content IS NULL) AS violations
FROM cells WHERE column_name NOT IN ('delivery_delay_days', 'return_reason') GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'max_length', count(*) FILTER (length(content) > longest)
FROM cells JOIN limits USING (column_name) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'allowed_values', count(*) FILTER (content NOT IN ('Gold', 'Silver', 'Bronze'))
FROM cells WHERE column_name = 'segment_client' GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'unique', count(content) - count(DISTINCT content) FROM keys WHERE NOT is_foreign GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(content) - count(found)
FROM keys LEFT JOIN (SELECT DISTINCT column_name, content, true AS found FROM keys WHERE NOT is_foreign) USING (column_name, content)
WHERE is_foreign GROUP BY 1, 2
UNION ALL
SELECT table_name, array_to_string(key_columns, ', '), 'unique',
       count(*) - count(DISTINCT list_transform(key_columns, lambda name: record ->> name))
FROM records JOIN natural_keys USING (table_name) GROUP BY 1, 2
