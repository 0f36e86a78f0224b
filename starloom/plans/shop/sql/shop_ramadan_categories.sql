SELECT category, cents(sum(total_amount)) AS revenue, sum(quantity)::BIGINT AS quantity_sold,
       rank() OVER (ORDER BY revenue DESC)::INT AS category_rank
FROM shop_sales_wide
WHERE is_ramadan = 1
GROUP BY category
