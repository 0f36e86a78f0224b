SELECT annee, mois, libelle_mois, periode_ramadan, region_admin, zone_geo, categorie,
       cents(sum(montant_ttc)) AS ca_ttc, cents(sum(montant_ht)) AS ca_ht, count(DISTINCT id_client) AS nb_clients_actifs,
       sum(quantite_vendue)::BIGINT AS volume_vendu, quotient(sum(montant_ttc), count(*)) AS panier_moyen,
       count(*) AS nb_commandes
FROM delivered_orders
WHERE id_region IS NOT NULL
GROUP BY ALL
