SELECT strftime(order_date, '%Y-%m') AS month_label, region, cents(sum(total_amount)) AS revenue
FROM sold_lines
GROUP BY ALL
