WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS month_label, region, cents(sum(total_amount)) AS revenue
    FROM sold_lines
    WHERE order_date >= (SELECT max(order_date) - INTERVAL 12 MONTH FROM shop_sales_wide)
    GROUP BY ALL
)
SELECT m.*, (SELECT count(*) + 1 FROM months o WHERE o.month_label = m.month_label AND o.revenue > m.revenue)::INT AS region_rank,
       earlier.revenue AS previous_revenue, quotient(100 * (m.revenue - earlier.revenue), earlier.revenue) AS growth_pct
FROM months m
ASOF LEFT JOIN months earlier ON earlier.region = m.region AND earlier.month_label < m.month_label
