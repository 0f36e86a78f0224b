SELECT category, count(*) AS line_count, sum(is_returned)::BIGINT AS returned_lines,
       quotient(100 * returned_lines, line_count) AS return_pct,
       CASE WHEN 20 * returned_lines > line_count THEN 'Rouge' WHEN 100 * returned_lines < 3 * line_count THEN 'Vert'
            ELSE 'Orange' END AS alert_level
FROM shop_sales_wide
GROUP BY category
