-- The issue log without its freely worded details.
WITH contents AS (
    SELECT 'shop_customers' AS table_name, row_no,
           [customer_id::TEXT, full_name, email, phone, city, region, registration_date, gender, birth_date] AS cells
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', row_no,
           [product_id::TEXT, product_name, category, sub_category, brand, supplier, price::TEXT, created_at]
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', row_no, [order_id::TEXT, customer_id::TEXT, order_date, order_status, total_amount::TEXT]
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', row_no,
           [order_item_id::TEXT, order_id::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT, discount_rate::TEXT]
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_payments', row_no,
           [payment_id::TEXT, order_id::TEXT, payment_method, payment_status, payment_date, amount_paid::TEXT]
    FROM shop_payments
    UNION ALL
    SELECT 'shop_deliveries', row_no,
           [delivery_id::TEXT, order_id::TEXT, delivery_city, delivery_region, delivery_status, shipping_company,
            shipped_date, delivered_date]
    FROM shop_deliveries
    UNION ALL
    SELECT 'shop_returns', row_no,
           [return_id::TEXT, order_id::TEXT, product_id::TEXT, return_reason, return_date, refund_amount::TEXT]
    FROM shop_returns
), copies AS (
    SELECT table_name, row_no,
           row_no > min(row_no) OVER (PARTITION BY table_name, list_transform(cells, lambda x: coalesce(x, ''))) AS is_copy
    FROM contents
), verdicts(table_name, row_no, record_id, removal, corrections) AS (
    SELECT 'shop_customers', row_no, customer_id, if(kept, NULL, 'invalid_or_duplicate_customer_id'),
           [if(bad_email, 'missing_or_invalid_email', NULL), if(repeated_email, 'duplicate_email', NULL),
            if(city = 'Unknown', 'missing_city', NULL), if(region = 'Unknown', 'missing_region', NULL),
            if(registered_on IS NULL, 'invalid_registration_date', NULL)]
    FROM judged_customers
    UNION ALL
    SELECT 'shop_products', row_no, product_id,
           if(product_id IS NULL OR row_no > min(row_no) OVER (PARTITION BY product_id),
              'invalid_or_duplicate_product_id', NULL),
           [if(price > 0 AND price <= 50000, NULL, 'invalid_catalog_price')]
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders', row_no, order_id, removal, [if(order_status = 'unknown', 'unknown_order_status', NULL)]
    FROM judged_orders
    UNION ALL
    SELECT 'shop_order_items', row_no, order_item_id, removal,
           [if(discount_rate NOT BETWEEN 0 AND 0.8, 'invalid_discount', NULL)]
    FROM judged_order_items
    UNION ALL
    SELECT 'shop_payments', row_no, payment_id, removal,
           [if(status = 'unknown', 'unclear_payment_status', NULL), if(amount_paid < 0, 'negative_payment', NULL)]
    FROM judged_payments
    UNION ALL
    SELECT 'shop_deliveries', row_no, delivery_id, removal,
           [CASE WHEN shipped_on IS NULL THEN 'missing_shipped_date'
                 WHEN shipped_on < order_date THEN 'shipped_before_order' END,
            CASE WHEN delivered_on IS NULL AND status = 'delivered' THEN 'missing_delivered_date'
                 WHEN delivered_on < order_date THEN 'delivered_before_order' END]
    FROM judged_deliveries
    UNION ALL
    SELECT 'shop_returns', row_no, return_id, removal, [if(refund_amount < 0, 'negative_refund', NULL)]
    FROM judged_returns
), issues AS (
    SELECT table_name, row_no,
           unnest(CASE WHEN is_copy THEN ['exact_duplicate'] WHEN removal IS NULL THEN corrections ELSE [removal] END)
               AS issue_type,
           record_id, if(is_copy OR removal IS NOT NULL, 'removed', 'corrected') AS action
    FROM verdicts JOIN copies USING (table_name, row_no)
)
SELECT * FROM issues WHERE issue_type IS NOT NULL
