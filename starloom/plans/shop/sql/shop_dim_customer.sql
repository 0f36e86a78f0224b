SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, full_name, gender, age_group, city, region,
       CASE WHEN spent >= 15000 THEN 'Gold' WHEN spent >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment_client,
       registration_date, DATE '2025-01-01' AS date_debut, DATE '9999-12-31' AS date_fin, 1 AS est_actif
FROM shop_clean_customers
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS spent FROM priced_lines WHERE order_status IN ('completed', 'returned') GROUP BY 1
) USING (customer_id)
