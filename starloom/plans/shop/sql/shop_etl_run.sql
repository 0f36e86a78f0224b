SELECT 'extracted' AS stage, table_name AS item, row_count FROM shop_extract_csv
UNION ALL SELECT unnest(['processed', 'loaded']), table_name, row_count FROM shop_table_sizes
UNION ALL SELECT 'quality', 'corrected', count(*) FROM shop_issues WHERE action = 'corrected'
UNION ALL SELECT 'quality', 'removed', count(*) FROM shop_issues WHERE action = 'removed'
