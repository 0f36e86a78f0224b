-- Each product name's quarterly sales to the home city.
SELECT year(order_date)::INT AS "year", quarter(order_date)::INT AS "quarter", product_name, category,
       sum(quantity)::BIGINT AS quantity_sold, cents(sum(total_amount)) AS revenue
FROM sold_lines
WHERE city = 'Zelmara'
GROUP BY ALL
