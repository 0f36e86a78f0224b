SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len(list_filter(texts, lambda x: coalesce(x, '') = '')) + len(decimals) - list_count(decimals)
                    + null_numbers), 0)::BIGINT AS empty_cells,
       coalesce(sum(list_sum(list_transform(texts, lambda x: length(x)))), 0)::BIGINT AS text_chars,
       coalesce(sum(list_sum(decimals)), 0)::DECIMAL(24,4) AS decimal_sum
FROM (VALUES ('shop_customers'), ('shop_products'), ('shop_orders'), ('shop_order_items'), ('shop_payments'),
             ('shop_deliveries'), ('shop_returns')) names(table_name)
LEFT JOIN shop_cells USING (table_name)
GROUP BY table_name
