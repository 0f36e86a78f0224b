WITH spread AS (
    SELECT ca_ttc AS amount, volume_vendu AS volume, nb_commandes AS orders, unnest([
        ['month', printf('%d-%02d', annee, mois), 'all', 'all'],
        ['category', 'all', 'all', categorie],
        ['region_month', printf('%d-%02d', annee, mois), region_admin, 'all'],
        ['region_category_quarter', printf('%d-Q%d', annee, (mois + 2) // 3), region_admin, categorie]
    ]) AS cut
    FROM ventes_mart_monthly
)
SELECT cut[1] AS view_name, cut[2] AS periode, cut[3] AS region_admin, cut[4] AS categorie, cents(sum(amount)) AS ca_ttc,
       sum(volume)::BIGINT AS volume_vendu, sum(orders)::BIGINT AS nb_commandes, quotient(sum(amount), sum(orders)) AS panier_moyen
FROM spread
GROUP BY ALL
