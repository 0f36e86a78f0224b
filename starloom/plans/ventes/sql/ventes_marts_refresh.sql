SELECT 'mart_monthly' AS table_name, count(*) AS row_count, cents(coalesce(sum(ca_ttc), 0)) AS control_total
FROM ventes_mart_monthly
UNION ALL SELECT 'mart_top_products', count(*), cents(coalesce(sum(ca_total), 0)) FROM ventes_mart_top_products
UNION ALL SELECT 'mart_couriers', count(*), cents(coalesce(sum(nb_livraisons), 0)) FROM ventes_mart_couriers
