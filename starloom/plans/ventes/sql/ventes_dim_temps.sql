SELECT strftime(d, '%Y%m%d')::INT AS id_date, d AS date_complete, day(d)::INT AS jour, month(d)::INT AS mois,
       quarter(d)::INT AS trimestre, year(d)::INT AS annee, weekofyear(d)::INT AS semaine, dayname(d) AS libelle_jour,
       monthname(d) AS libelle_mois, isodow(d) > 5 AS est_weekend,
       (annee IN (2024, 2025, 2026) AND strftime(d, '%m-%d') IN ('01-01', '01-11', '05-01'))
           OR (annee IN (2024, 2025) AND strftime(d, '%m-%d') IN ('07-30', '08-14', '11-06', '11-18')) AS est_ferie,
       d BETWEEN '2024-03-10' AND '2024-04-09' OR d BETWEEN '2025-03-01' AND '2025-03-30'
           OR d BETWEEN '2026-02-18' AND '2026-03-19' AS periode_ramadan,
       (SELECT count(*) FROM ventes_clean_commandes WHERE date_commande = d) AS nb_commandes
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
