SELECT if(grouping(region) = 1, 'segment', 'segment_region') AS cut_name, segment_client, coalesce(region, '') AS region,
       count(DISTINCT order_id) AS order_count, cents(sum(total_amount)) AS revenue, quotient(revenue, order_count) AS basket
FROM sold_lines
GROUP BY segment_client, ROLLUP (sold_lines.region)
