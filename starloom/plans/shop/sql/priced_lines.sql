-- Clean order lines with their order and their total.
SELECT i.*, o.customer_id, o.order_date, o.order_status,
       cents(quantity::DECIMAL(20,0) * unit_price * (1 - discount_rate)) AS total_amount
FROM shop_clean_order_items i JOIN shop_clean_orders o USING (order_id)
