SELECT row_number() OVER (ORDER BY product_id) AS product_key, * EXCLUDE (price, created_at),
       DATE '2025-01-01' AS date_debut, DATE '9999-12-31' AS date_fin, 1 AS est_actif
FROM shop_clean_products
