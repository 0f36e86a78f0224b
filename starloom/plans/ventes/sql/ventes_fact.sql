SELECT o.row_no AS id_vente, id_commande, id_date, id_client_sk AS id_client, id_produit_sk AS id_produit, id_region,
       l.id_livreur, id_client_nk, id_produit_nk, ville_livraison AS ville, id_livreur_nk,
       trunc(quantite)::INT AS quantite_vendue, cents(quantite::DECIMAL(20,4) * prix_unitaire) AS montant_ht,
       round(montant_ht::DECIMAL(24,2) * 1.2, 2)::DECIMAL(19,2) AS montant_ttc, 0::DECIMAL(5,2) AS remise_pct,
       if(date_livraison < date_commande, 0, date_livraison - date_commande)::INT AS delai_livraison_jours,
       statut AS statut_commande
FROM ventes_clean_commandes o
JOIN ventes_dim_temps ON date_complete = date_commande
JOIN ventes_dim_client ON id_client_nk = o.id_client
JOIN ventes_dim_produit ON id_produit_nk = o.id_produit
JOIN ventes_dim_livreur l ON id_livreur_nk = o.id_livreur
LEFT JOIN ventes_dim_region r ON r.ville = ville_livraison
WHERE id_commande IS NOT NULL AND statut <> 'inconnu'
