WITH daily AS (
    SELECT customer_id, landed_at::DATE AS date_debut, or_unknown(full_name) AS name, p.city, p.region
    FROM shop_customers c JOIN standard_place_names p ON p.source = 'customer' AND p.row_no = c.row_no
    WHERE customer_id IS NOT NULL
    QUALIFY c.row_no = max(c.row_no) OVER (PARTITION BY customer_id, date_debut)
), moves AS (
    SELECT *, arg_max(name, date_debut) OVER (PARTITION BY customer_id) AS full_name
    FROM daily
    QUALIFY [city, region] IS DISTINCT FROM lag([city, region]) OVER (PARTITION BY customer_id ORDER BY date_debut)
)
SELECT customer_id, row_number() OVER in_time::INT AS version_no, full_name, city, region, date_debut,
       lead(date_debut, 1, DATE '9999-12-31') OVER in_time AS date_fin, lead(date_debut) OVER in_time IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_debut)
