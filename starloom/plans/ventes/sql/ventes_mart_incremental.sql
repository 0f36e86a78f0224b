WITH early_orders AS (
    SELECT t.*, cents(t.quantite::DECIMAL(20,4) * t.prix_unitaire) AS before_tax
    FROM typed_order_rows t JOIN raw_commandes USING (row_no)
    WHERE landed_at < '2026-05-01' AND t.id_commande IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY t.id_commande)
), early AS (
    SELECT annee, mois, periode_ramadan, r.region_admin, zone_geo, categorie,
           cents(sum(cents(before_tax::DECIMAL(24,2) * 1.2))) AS ca_ttc, sum(before_tax) AS ca_ht,
           count(DISTINCT id_client) AS nb_clients_actifs, sum(trunc(quantite)) AS volume_vendu, count(*) AS nb_commandes
    FROM early_orders
    JOIN ventes_dim_temps ON date_complete = date_commande
    JOIN ventes_dim_client ON id_client_nk = id_client
    JOIN ventes_dim_produit ON id_produit_nk = id_produit
    JOIN ventes_dim_region r ON r.ville = ville_livraison
    WHERE is_valid AND statut = 'livré'
    GROUP BY ALL
)
SELECT annee, mois, periode_ramadan, region_admin, zone_geo, categorie,
       CASE WHEN e.ca_ttc IS NULL THEN 'added' WHEN m.ca_ttc IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       e.ca_ttc AS old_ca_ttc, m.ca_ttc AS new_ca_ttc, e.nb_clients_actifs AS old_clients, m.nb_clients_actifs AS new_clients
FROM early e FULL JOIN ventes_mart_monthly m USING (annee, mois, periode_ramadan, region_admin, zone_geo, categorie)
WHERE e.ca_ttc IS DISTINCT FROM m.ca_ttc OR e.ca_ht <> m.ca_ht OR e.nb_clients_actifs <> m.nb_clients_actifs
   OR e.volume_vendu <> m.volume_vendu OR e.nb_commandes <> m.nb_commandes
