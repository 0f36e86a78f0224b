SELECT annee, mois, libelle_mois, periode_ramadan, cents(sum(montant_ttc)) AS ca_ttc, sum(quantite_vendue)::BIGINT AS volume_vendu
FROM wide_orders
WHERE categorie = 'Alimentation'
GROUP BY ALL
