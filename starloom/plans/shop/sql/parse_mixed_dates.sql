SELECT row_no,
       list_any_value(readings) AS parsed_date,
       list_position(list_transform(readings, lambda reading: reading IS NOT NULL), true)::INT AS form_no
FROM (SELECT row_no, read_date_forms(order_date) AS readings FROM shop_orders)
