SELECT "year", "quarter",
       row_number() OVER (PARTITION BY "year", "quarter" ORDER BY revenue DESC, quantity_sold DESC, product_name, category)::INT
           AS place_no,
       product_name, category, quantity_sold, revenue
FROM home_city_quarters
QUALIFY place_no <= 10
