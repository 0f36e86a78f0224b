SELECT row_number() OVER (ORDER BY delivery_status, shipping_company, delivery_city, delivery_region) AS delivery_key, *
FROM (
    SELECT delivery_status, shipping_company, delivery_city, delivery_region FROM shop_clean_deliveries
    UNION SELECT 'unknown', 'Unknown', 'Unknown', 'Unknown'
)
