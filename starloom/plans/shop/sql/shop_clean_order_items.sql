SELECT order_item_id, order_id, product_id, quantity, unit_price,
       if(discount_rate BETWEEN 0 AND 0.8, discount_rate, 0)::DECIMAL(5,4) AS discount_rate
FROM judged_order_items
WHERE removal IS NULL
