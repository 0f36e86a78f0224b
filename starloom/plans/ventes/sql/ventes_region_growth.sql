WITH months AS (SELECT region_admin, annee, mois, cents(sum(ca_ttc)) AS ca_total FROM ventes_mart_monthly GROUP BY ALL)
SELECT m.*, earlier.ca_total AS ca_precedent, quotient(100 * (m.ca_total - earlier.ca_total), earlier.ca_total) AS evolution_pct
FROM months m
ASOF LEFT JOIN months earlier ON earlier.region_admin = m.region_admin AND earlier.annee * 12 + earlier.mois < m.annee * 12 + m.mois
