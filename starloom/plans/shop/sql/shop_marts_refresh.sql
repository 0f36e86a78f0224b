SELECT 'dim_carrier' AS table_name, count(*) AS row_count, NULL::DECIMAL(18,2) AS control_total FROM shop_dim_carrier
UNION ALL SELECT 'mart_monthly', count(*), cents(coalesce(sum(ca_ttc), 0)) FROM shop_mart_monthly
UNION ALL SELECT 'mart_top_products', count(*), cents(coalesce(sum(ca_total), 0)) FROM shop_mart_top_products
UNION ALL SELECT 'mart_carriers', count(*), cents(coalesce(sum(nb_livraisons), 0)) FROM shop_mart_carriers
