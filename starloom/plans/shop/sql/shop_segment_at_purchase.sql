SELECT order_id, l.customer_id, order_date, cents(sum(total_amount)) AS order_total, version_no,
       h.segment_client AS segment_at_purchase, l.segment_client AS stored_segment
FROM sold_lines l
JOIN shop_segment_history h ON h.customer_id = l.customer_id AND order_date >= date_debut AND order_date < date_fin
GROUP BY ALL
