WITH tests(table_name, record_id, column_name, rule_name, broken) AS (
    SELECT 'fait_ventes', id_commande, unnest(['id_date', 'id_client', 'id_produit', 'id_region']), 'not_null',
           unnest([id_date, id_client, id_produit, id_region]) IS NULL
    FROM ventes_fact
    UNION ALL
    SELECT 'fait_ventes', id_commande, unnest(['montant_ht', 'montant_ttc']), 'range',
           unnest([montant_ht, montant_ttc]) NOT BETWEEN 0 AND 9999999999.99
    FROM ventes_fact
    UNION ALL SELECT 'fait_ventes', id_commande, 'quantite_vendue', 'range', quantite_vendue <= 0 FROM ventes_fact
    UNION ALL SELECT 'fait_ventes', id_commande, 'id_commande', 'max_length', length(id_commande) > 30 FROM ventes_fact
    UNION ALL
    SELECT 'fait_ventes', id_commande, 'statut_commande', 'allowed_values',
           statut_commande NOT IN ('livré', 'annulé', 'en_cours', 'retourné')
    FROM ventes_fact
    UNION ALL
    SELECT 'dim_client', id_client_nk, 'segment_client', 'allowed_values', segment_client NOT IN ('Gold', 'Silver', 'Bronze')
    FROM ventes_dim_client
    UNION ALL
    SELECT 'dim_client', id_client_nk, unnest(['id_client_nk', 'nom_complet', 'ville']), 'max_length',
           length(unnest([id_client_nk, nom_complet, ville])) > unnest([20, 200, 100])
    FROM ventes_dim_client
    UNION ALL SELECT 'dim_produit', id_produit_nk, 'nom_produit', 'not_null', nom_produit IS NULL FROM ventes_dim_produit
    UNION ALL
    SELECT 'dim_produit', id_produit_nk, unnest(['id_produit_nk', 'nom_produit', 'marque', 'fournisseur']), 'max_length',
           length(unnest([id_produit_nk, nom_produit, marque, fournisseur])) > unnest([20, 200, 100, 100])
    FROM ventes_dim_produit
)
SELECT * EXCLUDE (broken) FROM tests WHERE broken
