SELECT region, count(*) AS customer_count, count(*) FILTER (segment_client = 'Gold') AS gold,
       count(*) FILTER (segment_client = 'Silver') AS silver, count(*) FILTER (segment_client = 'Bronze') AS bronze
FROM shop_dim_customer
GROUP BY region
