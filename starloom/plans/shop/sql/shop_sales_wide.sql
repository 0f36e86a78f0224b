SELECT order_item_id, order_id, full_date AS order_date, is_ramadan, order_status,
       customer_id, full_name, gender, age_group, segment_client, c.city AS customer_city, c.region AS customer_region,
       product_id, product_name, category, sub_category, brand, supplier,
       r.city, r.region, payment_method, payment_status, delivery_status, shipping_company,
       quantity, unit_price, discount_rate, total_amount, amount_paid,
       is_returned, refund_amount, return_reason, delivery_delay_days
FROM shop_fact_sales
JOIN shop_dim_date USING (date_key)
JOIN shop_dim_customer c USING (customer_key)
JOIN shop_dim_product USING (product_key)
JOIN shop_dim_region r USING (region_key)
JOIN shop_dim_payment USING (payment_key)
JOIN shop_dim_delivery USING (delivery_key)
