WITH spread AS (
    SELECT *, unnest([
        ['region', region, ''], ['city', city, ''], ['category', category, ''], ['payment_method', payment_method, ''],
        ['shipping_company', shipping_company, ''], ['delivery_status', delivery_status, ''],
        ['order_status', order_status, ''], ['return_reason', return_reason, ''],
        ['month', strftime(order_date, '%Y-%m'), ''],
        ['quarter_category', strftime(order_date, '%Y-Q') || quarter(order_date), category],
        ['city_region', city, region], ['category_region', category, region]
    ]) AS cut
    FROM shop_sales_wide
)
SELECT cut[1] AS cut_name, cut[2] AS member_1, cut[3] AS member_2, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, cents(sum(total_amount)) AS revenue, sum(quantity)::BIGINT AS quantity_sold,
       cents(sum(amount_paid)) AS paid, cents(sum(refund_amount)) AS refunds, quotient(revenue, order_count) AS basket,
       sum(is_returned)::BIGINT AS returned_lines, quotient(100 * returned_lines, line_count) AS return_pct,
       count(*) FILTER (delivery_status = 'failed') AS failed_lines, quotient(100 * failed_lines, line_count) AS failure_pct,
       quotient(sum(delivery_delay_days), count(delivery_delay_days)) AS avg_delay_days
FROM spread
WHERE cut[1] <> 'return_reason' OR is_returned = 1
GROUP BY 1, 2, 3
