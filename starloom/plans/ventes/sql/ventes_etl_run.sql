SELECT 'commandes_raw' AS item, count(*) AS row_count FROM raw_commandes
UNION ALL SELECT 'clients_raw', count(*) FROM raw_clients
UNION ALL SELECT 'produits_raw', count(*) FROM ventes_read_catalog
UNION ALL SELECT 'commandes_nettoyees', count(*) FROM ventes_clean_commandes
UNION ALL SELECT 'clients_nettoyes', count(*) FROM ventes_clean_clients
UNION ALL SELECT * FROM order_star_sizes
