WITH counted AS (
    SELECT *, read_date(return_date) AS returned_on
    FROM shop_returns
    WHERE return_id IS NOT NULL AND returned_on IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY return_id)
), windows AS (
    SELECT returned_on - unnest(range(7))::INT AS window_start, coalesce(category, 'Unknown') AS category, refund_amount
    FROM counted LEFT JOIN shop_clean_products USING (product_id)
)
SELECT window_start, window_start + 7 AS window_end, category, count(*) AS return_count,
       cents(sum(greatest(refund_amount, 0))) AS refunds
FROM windows
GROUP BY ALL
