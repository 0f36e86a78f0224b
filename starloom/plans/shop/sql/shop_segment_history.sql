WITH rating_days AS (
    SELECT customer_id, unnest(generate_series(
               date_trunc('month', min(order_date)),
               (SELECT date_trunc('month', max(order_date)) + INTERVAL 1 MONTH FROM sold_lines),
               INTERVAL 1 MONTH))::DATE AS date_debut
    FROM sold_lines
    GROUP BY customer_id
), ratings AS (
    SELECT d.customer_id, date_debut, cents(coalesce(sum(total_amount), 0)) AS revenue_12m,
           CASE WHEN revenue_12m >= 15000 THEN 'Gold' WHEN revenue_12m >= 5000 THEN 'Silver' ELSE 'Bronze' END AS rating
    FROM rating_days d
    LEFT JOIN sold_lines l ON l.customer_id = d.customer_id
                          AND order_date < date_debut AND order_date >= date_debut - INTERVAL 12 MONTH
    GROUP BY 1, 2
), runs AS (
    SELECT * FROM ratings QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY customer_id ORDER BY date_debut)
)
SELECT customer_id, row_number() OVER in_time::INT AS version_no, rating AS segment_client, revenue_12m, date_debut,
       lead(date_debut, 1, DATE '9999-12-31') OVER in_time AS date_fin, lead(date_debut) OVER in_time IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY customer_id ORDER BY date_debut)
