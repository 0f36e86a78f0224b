SELECT landed_at::DATE AS landed_on, coalesce(removal, 'accepted') AS outcome, count(*) AS row_count,
       cents(sum(source_total_amount)) AS amount
FROM judged_orders
GROUP BY ALL
