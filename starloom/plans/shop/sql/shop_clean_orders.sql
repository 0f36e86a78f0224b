SELECT order_id, customer_id, ordered_on AS order_date, order_status, source_total_amount
FROM judged_orders
WHERE removal IS NULL
