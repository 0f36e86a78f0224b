SELECT row_number() OVER (ORDER BY city, region) AS region_key, city, region, 'Maroc' AS country
FROM (
    SELECT city, region FROM shop_clean_customers
    UNION SELECT delivery_city, delivery_region FROM shop_clean_deliveries
    UNION SELECT 'Unknown', 'Unknown'
)
