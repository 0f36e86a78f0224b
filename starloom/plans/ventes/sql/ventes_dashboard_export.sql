SELECT 'kpis' AS export_name, count(*) AS row_count, true AS succeeded FROM ventes_kpis
UNION ALL SELECT 'ca_mensuel', count(*), true FROM ventes_mart_monthly
UNION ALL SELECT 'ca_region', count(*), true FROM ventes_revenue_by_city
UNION ALL SELECT 'top_produits_ville', count(*), true FROM ventes_top_products_city
UNION ALL SELECT 'segments_clients', count(*), true FROM ventes_percentile_segments
UNION ALL SELECT 'taux_retour_categorie', count(*), true FROM ventes_return_rate_category
UNION ALL SELECT 'ramadan_food', count(*), true FROM ventes_ramadan_food
UNION ALL SELECT 'livraison_retours', count(*), true FROM ventes_courier_scorecard
