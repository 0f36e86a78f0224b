WITH held AS (SELECT DISTINCT order_id, product_id FROM sold_lines),
     popularity AS (SELECT product_id, count(*) AS orders FROM held GROUP BY ALL),
     pairs AS (
         SELECT a.product_id, b.product_id AS partner_id, count(*) AS pair_orders
         FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
         GROUP BY ALL HAVING count(*) >= 5)
SELECT pairs.product_id, partner_id,
       row_number() OVER (PARTITION BY pairs.product_id ORDER BY pair_orders DESC, partner_id)::INT AS partner_no,
       pair_orders, a.orders AS product_orders, b.orders AS partner_orders, pair_orders / a.orders AS confidence,
       pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs
JOIN popularity a ON a.product_id = pairs.product_id
JOIN popularity b ON b.product_id = partner_id
