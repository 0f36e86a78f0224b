WITH last_rows AS (SELECT * FROM typed_order_rows WHERE is_last),
dated AS (SELECT * FROM last_rows WHERE date_commande IS NOT NULL)
SELECT 'commandes' AS feed, 'rows_in' AS rule_name, count(*) AS row_count FROM raw_commandes
UNION ALL SELECT 'commandes', 'duplicates', count(*) FROM typed_order_rows WHERE NOT is_last
UNION ALL SELECT 'commandes', 'invalid_dates', count(*) FROM last_rows WHERE date_commande IS NULL
UNION ALL SELECT 'commandes', 'unknown_statuses', count(*) FROM dated WHERE statut = 'inconnu'
UNION ALL SELECT 'commandes', 'invalid_quantities', count(*) FROM dated WHERE coalesce(quantite, 0) <= 0
UNION ALL SELECT 'commandes', 'invalid_prices', count(*) FROM dated WHERE quantite > 0 AND coalesce(prix_unitaire, 0) <= 0
UNION ALL SELECT 'commandes', 'missing_couriers', count(*) FROM last_rows WHERE is_valid AND lacks_courier
UNION ALL SELECT 'commandes', 'rows_out', count(*) FROM ventes_clean_commandes
UNION ALL SELECT 'clients', 'rows_in', count(*) FROM raw_clients
UNION ALL SELECT 'clients', 'duplicates', count(*) FROM raw_clients ANTI JOIN ventes_clean_clients USING (row_no)
UNION ALL SELECT 'clients', 'invalid_emails', count(*) FROM ventes_clean_clients WHERE email IS NULL
UNION ALL SELECT 'clients', 'rows_out', count(*) FROM ventes_clean_clients
UNION ALL SELECT 'produits', 'rows_in', count(*) FROM ventes_read_catalog
UNION ALL SELECT 'produits', 'missing_prices', count(*) FROM ventes_read_catalog WHERE prix_catalogue IS NULL
UNION ALL SELECT 'produits', 'inactive', count(*) FROM ventes_clean_produits WHERE NOT est_actif
UNION ALL SELECT 'produits', 'rows_out', count(*) FROM ventes_clean_produits
