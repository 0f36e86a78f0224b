WITH names AS (
    SELECT product_name, category, sum(quantity)::BIGINT AS quantity_sold, cents(sum(total_amount)) AS revenue,
           sum(is_returned)::BIGINT AS returned_lines, cents(sum(refund_amount)) AS refunds
    FROM shop_sales_wide
    GROUP BY ALL
)
SELECT 'sold' AS list_name,
       row_number() OVER (ORDER BY quantity_sold DESC, revenue DESC, product_name, category)::INT AS place_no, *
FROM names QUALIFY place_no <= 10
UNION ALL
SELECT 'returned', row_number() OVER (ORDER BY returned_lines DESC, refunds DESC, product_name, category)::INT AS place_no, *
FROM names QUALIFY place_no <= 10
