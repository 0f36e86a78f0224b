SELECT nom_livreur, zone_couverture, annee, mois, count(*) AS nb_livraisons, avg(delay) AS delai_moyen_jours,
       sum(late)::BIGINT AS nb_livraisons_retard, quotient(100 * sum(late), count(*)) AS taux_retard_pct
FROM arrived_orders
GROUP BY ALL
