SELECT categorie, count(*) AS nb_total, count(*) FILTER (statut_commande = 'retourné') AS nb_retours,
       quotient(100 * nb_retours, nb_total) AS taux_retour_pct,
       CASE WHEN taux_retour_pct < 3 THEN 'Vert' WHEN taux_retour_pct <= 5 THEN 'Orange' ELSE 'Rouge' END
           || ' - ' || round(taux_retour_pct, 1) || '%' AS badge
FROM wide_orders
GROUP BY categorie
