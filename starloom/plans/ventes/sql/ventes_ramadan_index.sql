WITH periods AS (
    SELECT basis, periode_ramadan, count(*) AS nb_lignes, sum(volume_vendu)::BIGINT AS volume_total, sum(ca_ttc) AS amount
    FROM (
        SELECT 'monthly' AS basis, periode_ramadan, volume_vendu, ca_ttc FROM ventes_ramadan_food
        UNION ALL
        SELECT 'mart', periode_ramadan, volume_vendu, ca_ttc FROM ventes_mart_monthly
        WHERE categorie = 'Alimentation' AND annee >= 2022
    )
    GROUP BY ALL
)
SELECT p.* EXCLUDE (amount), quotient(p.amount, p.nb_lignes) AS ca_moyen,
       quotient(100 * p.amount * base.nb_lignes, base.amount * p.nb_lignes) AS indice
FROM periods p LEFT JOIN periods base ON base.basis = p.basis AND NOT base.periode_ramadan
