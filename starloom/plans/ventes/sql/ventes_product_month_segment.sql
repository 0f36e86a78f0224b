SELECT id_produit_nk, nom_produit, annee, mois, segment_client, sum(quantite_vendue)::BIGINT AS qte_totale,
       cents(sum(montant_ttc)) AS ca_ttc
FROM wide_orders
WHERE annee IN (2024, 2025)
GROUP BY ALL
