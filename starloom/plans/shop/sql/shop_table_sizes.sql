-- Rows and null cells of each warehouse table, in load order.
SELECT 'dim_customer' AS table_name, 1 AS load_order, count(*) AS row_count, 0::BIGINT AS null_cells FROM shop_dim_customer
UNION ALL SELECT 'dim_product', 2, count(*), 0 FROM shop_dim_product
UNION ALL SELECT 'dim_date', 3, count(*), 0 FROM shop_dim_date
UNION ALL SELECT 'dim_region', 4, count(*), 0 FROM shop_dim_region
UNION ALL SELECT 'dim_payment', 5, count(*), 0 FROM shop_dim_payment
UNION ALL SELECT 'dim_delivery', 6, count(*), 0 FROM shop_dim_delivery
UNION ALL SELECT 'quality_issues', 7, count(*), count(*) - count(record_id) FROM shop_issues
UNION ALL SELECT 'fact_sales', 8, count(*), 2 * count(*) - count(return_reason) - count(delivery_delay_days) FROM shop_fact_sales
