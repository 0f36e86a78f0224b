SELECT shipping_company AS nom_livreur, region AS zone_couverture, year(order_date)::INT AS annee, month(order_date)::INT AS mois,
       count(*) AS nb_livraisons, quotient(sum(delivery_delay_days), count(*)) AS delai_moyen_jours,
       sum(late)::BIGINT AS nb_livraisons_retard, quotient(100 * sum(late), count(*)) AS taux_retard_pct
FROM (SELECT *, (delivery_status = 'failed' OR delivery_delay_days > 3)::INT AS late FROM sold_lines)
WHERE delivery_delay_days IS NOT NULL
GROUP BY ALL
