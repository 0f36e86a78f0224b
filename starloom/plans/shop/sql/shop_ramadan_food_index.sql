WITH periods AS (
    SELECT if(is_ramadan = 1, 'Ramadan', 'Hors Ramadan') AS periode, cents(sum(total_amount)) AS revenue,
           sum(quantity)::BIGINT AS quantity_sold, quotient(revenue, count(*)) AS line_mean,
           count(DISTINCT order_date) AS day_count, quotient(revenue, day_count) AS daily_revenue
    FROM sold_lines
    WHERE category = 'Food'
    GROUP BY 1
)
SELECT p.*, quotient(100 * p.daily_revenue, base.daily_revenue) AS ramadan_index
FROM periods p JOIN periods base ON base.periode = 'Hors Ramadan'
