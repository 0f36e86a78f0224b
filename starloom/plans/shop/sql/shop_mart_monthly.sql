SELECT year(order_date)::INT AS annee, month(order_date)::INT AS mois, monthname(order_date) AS libelle_mois,
       is_ramadan AS periode_ramadan, region AS region_admin, 'Maroc' AS zone_geo, category AS categorie,
       cents(sum(total_amount)) AS ca_ttc, quotient(sum(total_amount), 1.2) AS ca_ht,
       count(DISTINCT customer_id) AS nb_clients_actifs, sum(quantity)::BIGINT AS volume_vendu,
       quotient(sum(total_amount), count(DISTINCT order_id)) AS panier_moyen, count(DISTINCT order_id) AS nb_commandes
FROM sold_lines
GROUP BY ALL
