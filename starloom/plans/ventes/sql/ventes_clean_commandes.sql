SELECT * EXCLUDE (lacks_courier, is_last, is_valid) FROM typed_order_rows WHERE is_last AND is_valid
