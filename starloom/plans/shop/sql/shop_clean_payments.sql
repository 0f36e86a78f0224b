SELECT order_id, payment_id, coalesce(listed.name, or_unknown(payment_method)) AS payment_method, status AS payment_status,
       read_date(payment_date) AS payment_date, greatest(amount_paid, 0)::DECIMAL(12,2) AS amount_paid
FROM judged_payments
LEFT JOIN (VALUES ('Cash on Delivery'), ('Credit Card'), ('Bank Transfer'), ('Wallet')) listed(name)
       ON lower(listed.name) = match_key(payment_method)
WHERE removal IS NULL
