SELECT order_id, product_id, return_id, or_unknown(return_reason) AS return_reason,
       read_date(return_date) AS return_date, greatest(refund_amount, 0)::DECIMAL(12,2) AS refund_amount
FROM judged_returns
WHERE removal IS NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id, product_id)
