WITH offers AS (
    SELECT DISTINCT product_id, price, nullif(category, '') AS written_category, nullif(product_name, ''),
           nullif(sub_category, ''), nullif(brand, ''), nullif(supplier, ''), nullif(created_at, '')
    FROM shop_products
    WHERE price > 0 AND price <= 50000
), medians AS (
    SELECT category, cents((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5) AS price
    FROM (SELECT coalesce(written_category, 'Unknown') AS category, list(price ORDER BY price) AS prices FROM offers GROUP BY 1)
)
SELECT product_id, coalesce(nullif(strip(product_name), ''), 'Product ' || product_id) AS product_name,
       or_unknown(p.category) AS category, or_unknown(sub_category) AS sub_category,
       or_unknown(brand) AS brand, or_unknown(supplier) AS supplier,
       if(p.price > 0 AND p.price <= 50000, p.price, coalesce(m.price, 100))::DECIMAL(10,2) AS price,
       coalesce(read_date(created_at), DATE '2025-01-01') AS created_at
FROM shop_products p
LEFT JOIN medians m ON m.category = or_unknown(p.category)
WHERE product_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
