SELECT 'dim_temps' AS table_name, count(*) AS row_count FROM ventes_dim_temps
UNION ALL SELECT 'dim_client', count(*) FROM ventes_dim_client
UNION ALL SELECT 'dim_produit', count(*) FROM ventes_dim_produit
UNION ALL SELECT 'dim_region', count(*) FROM ventes_dim_region
UNION ALL SELECT 'dim_livreur', count(*) FROM ventes_dim_livreur
UNION ALL SELECT 'fait_ventes', count(*) FROM ventes_fact
