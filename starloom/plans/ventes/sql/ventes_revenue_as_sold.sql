SELECT annee, coalesce(at_sale.categorie, oldest.categorie) AS categorie_at_sale, today.categorie AS categorie_now,
       count(*) AS nb_commandes, cents(sum(montant_ttc)) AS ca_ttc
FROM delivered_orders o
ASOF LEFT JOIN ventes_product_history at_sale ON at_sale.id_produit_nk = o.id_produit_nk AND at_sale.date_debut <= date_complete
JOIN ventes_product_history oldest ON oldest.id_produit_nk = o.id_produit_nk AND oldest.version_no = 1
JOIN ventes_product_history today ON today.id_produit_nk = o.id_produit_nk AND today.is_current
GROUP BY ALL
