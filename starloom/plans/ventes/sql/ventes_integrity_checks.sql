SELECT table_name AS check_name, row_count FROM order_star_sizes
UNION ALL SELECT 'faits_sans_date', count(*) FROM ventes_fact ANTI JOIN ventes_dim_temps USING (id_date)
UNION ALL SELECT 'faits_sans_produit', count(*) FROM ventes_fact ANTI JOIN ventes_dim_produit ON id_produit_sk = id_produit
UNION ALL SELECT 'faits_sans_client', count(*) FROM ventes_fact ANTI JOIN ventes_dim_client ON id_client_sk = id_client
UNION ALL SELECT 'faits_sans_region', count(*) FROM ventes_fact ANTI JOIN ventes_dim_region USING (id_region)
UNION ALL SELECT 'quantites_invalides', count(*) FILTER (quantite_vendue < 1) FROM ventes_fact
UNION ALL SELECT 'montants_negatifs', count(*) FILTER (least(montant_ht, montant_ttc) < 0) FROM ventes_fact
