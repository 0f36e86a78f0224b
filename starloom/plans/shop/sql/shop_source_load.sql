WITH customers AS (
    SELECT DISTINCT ON (customer_id) * FROM shop_customers WHERE customer_id IS NOT NULL ORDER BY row_no
), products AS (
    SELECT DISTINCT ON (product_id) * FROM shop_products WHERE product_id IS NOT NULL ORDER BY row_no
), loaded_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders SEMI JOIN customers USING (customer_id)
    WHERE order_id IS NOT NULL ORDER BY row_no
), items AS (
    SELECT DISTINCT ON (order_item_id) * FROM shop_order_items
    SEMI JOIN loaded_orders USING (order_id) SEMI JOIN products USING (product_id)
    WHERE order_item_id IS NOT NULL ORDER BY row_no
), payments AS (
    SELECT DISTINCT ON (payment_id) * FROM shop_payments SEMI JOIN loaded_orders USING (order_id)
    WHERE payment_id IS NOT NULL ORDER BY row_no
), deliveries AS (
    SELECT DISTINCT ON (delivery_id) * FROM shop_deliveries SEMI JOIN loaded_orders USING (order_id)
    WHERE delivery_id IS NOT NULL ORDER BY row_no
), loaded_returns AS (
    SELECT DISTINCT ON (return_id) * FROM shop_returns
    SEMI JOIN loaded_orders USING (order_id) SEMI JOIN products USING (product_id)
    WHERE return_id IS NOT NULL ORDER BY row_no
), loaded(table_name, row_no, dates) AS (
    SELECT 'shop_customers', row_no, [registration_date, birth_date] FROM customers
    UNION ALL SELECT 'shop_products', row_no, [created_at] FROM products
    UNION ALL SELECT 'shop_orders', row_no, [order_date] FROM loaded_orders
    UNION ALL SELECT 'shop_order_items', row_no, [] FROM items
    UNION ALL SELECT 'shop_payments', row_no, [payment_date] FROM payments
    UNION ALL SELECT 'shop_deliveries', row_no, [shipped_date, delivered_date] FROM deliveries
    UNION ALL SELECT 'shop_returns', row_no, [return_date] FROM loaded_returns
), readings AS (
    SELECT table_name, read_date_forms(written) AS forms FROM (SELECT table_name, unnest(dates) AS written FROM loaded)
), counts AS (
    SELECT table_name, row_count AS rows_in, (SELECT count(*) FROM loaded l WHERE l.table_name = e.table_name) AS rows_loaded,
           (SELECT count(*) FROM readings r WHERE r.table_name = e.table_name
               AND coalesce(forms[1], forms[2], forms[3], forms[4], forms[6]) IS NULL) AS null_dates
    FROM shop_extract_csv e
)
SELECT table_name, rows_in, rows_loaded, rows_in - rows_loaded AS rows_ignored, null_dates FROM counts
