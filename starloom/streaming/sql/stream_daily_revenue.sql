SELECT date_commande, ville_livraison, count(*) AS nb_commandes,
       cents(sum(cents(round(quantite::DECIMAL(20,4) * prix_unitaire, 2) * 1.2))) AS ca_ttc
FROM ventes_clean_commandes
WHERE id_commande IS NOT NULL AND statut = 'livré'
GROUP BY ALL
