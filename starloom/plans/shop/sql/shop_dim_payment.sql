SELECT row_number() OVER (ORDER BY payment_method, payment_status) AS payment_key, *
FROM (SELECT payment_method, payment_status FROM shop_clean_payments UNION SELECT 'Unknown', 'unknown')
