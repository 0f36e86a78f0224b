SELECT * FROM shop_sales_wide WHERE order_status IN ('completed', 'returned')
