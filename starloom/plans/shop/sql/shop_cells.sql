-- Every raw shop row with its text cells, its decimal cells and the number of its other null cells.
SELECT 'shop_customers' AS table_name, [full_name, email, phone, city, region, registration_date, gender, birth_date] AS texts,
       []::DECIMAL(24,4)[] AS decimals, (customer_id IS NULL)::INT AS null_numbers
FROM shop_customers
UNION ALL
SELECT 'shop_products', [product_name, category, sub_category, brand, supplier, created_at], [price], 1 - list_count([product_id])
FROM shop_products
UNION ALL
SELECT 'shop_orders', [order_date, order_status], [total_amount], 2 - list_count([order_id, customer_id]) FROM shop_orders
UNION ALL
SELECT 'shop_order_items', [], [unit_price, discount_rate], 4 - list_count([order_item_id, order_id, product_id, quantity])
FROM shop_order_items
UNION ALL
SELECT 'shop_payments', [payment_method, payment_status, payment_date], [amount_paid], 2 - list_count([payment_id, order_id])
FROM shop_payments
UNION ALL
SELECT 'shop_deliveries', [delivery_city, delivery_region, delivery_status, shipping_company, shipped_date, delivered_date],
       [], 2 - list_count([delivery_id, order_id])
FROM shop_deliveries
UNION ALL
SELECT 'shop_returns', [return_reason, return_date], [refund_amount], 3 - list_count([return_id, order_id, product_id])
FROM shop_returns
