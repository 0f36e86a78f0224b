WITH months AS (SELECT customer_id, date_trunc('month', order_date) AS bought, sum(total_amount) AS spent FROM sold_lines GROUP BY ALL),
buyers AS (SELECT customer_id, min(bought) AS cohort FROM months GROUP BY ALL),
followed AS (SELECT *, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(bought) FROM months))))::INT AS month_no FROM buyers),
dated AS (SELECT *, cohort + to_months(month_no) AS this_month, cohort + to_months(month_no - 1) AS last_month FROM followed),
cells AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_no, count(*) AS cohort_size, count(a.bought) AS active_customers,
           count(a.bought) FILTER (b.bought IS NULL AND month_no > 0) AS won_back, coalesce(sum(a.spent), 0)::DECIMAL(28,2) AS revenue
    FROM dated d
    LEFT JOIN months a ON a.customer_id = d.customer_id AND a.bought = this_month
    LEFT JOIN months b ON b.customer_id = d.customer_id AND b.bought = last_month
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue, so_far), quotient(100 * active_customers, cohort_size) AS retention_pct, revenue,
       quotient(so_far, cohort_size)::DECIMAL(28,2) AS value_per_customer
FROM (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no) AS so_far FROM cells)
