WITH amounts AS (
    SELECT order_id, o.order_status, source_total_amount, count(order_item_id) AS line_count,
           cents(coalesce(sum(total_amount), 0)) AS lines_total, coalesce(p.amount_paid, 0)::DECIMAL(12,2) AS paid,
           cents(coalesce(sum(f.amount_paid), 0)) AS allocated
    FROM shop_clean_orders o
    LEFT JOIN shop_clean_payments p USING (order_id)
    LEFT JOIN shop_fact_sales f USING (order_id)
    GROUP BY ALL
)
SELECT *, cents(source_total_amount - lines_total) AS header_gap, cents(paid - lines_total) AS payment_gap,
       cents(paid - allocated) AS unallocated
FROM amounts
WHERE NOT (source_total_amount = lines_total AND lines_total = paid AND paid = allocated)
