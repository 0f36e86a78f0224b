SELECT row_number() OVER (ORDER BY "year" DESC, "quarter" DESC, revenue DESC, quantity_sold DESC, product_name, category)::INT
           AS place_no, *
FROM home_city_quarters
QUALIFY place_no <= 10
