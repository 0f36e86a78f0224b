WITH couriers AS (
    SELECT nom_livreur, type_transport, zone_couverture, count(*) AS nb_livraisons, quotient(sum(delay), count(*)) AS delai_moyen,
           sum(late)::BIGINT AS nb_retards, quotient(100 * sum(late), count(*)) AS taux_retard_pct,
           count(*) FILTER (statut_commande = 'retourné') AS nb_retours
    FROM arrived_orders
    GROUP BY ALL
)
SELECT *, CASE WHEN nom_livreur <> 'Livreur inconnu' THEN (
           SELECT count(*) + 1 FROM couriers o WHERE o.nom_livreur <> 'Livreur inconnu' AND o.delai_moyen < c.delai_moyen
       ) END::INT AS rang
FROM couriers c
