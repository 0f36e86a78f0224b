SELECT *, quotient(100 * ca_ttc, sum(ca_ttc) OVER ()) AS pct_ca
FROM (
    SELECT ville, region_admin, zone_geo, cents(sum(montant_ttc)) AS ca_ttc, count(*) AS nb_commandes,
           count(DISTINCT id_client) AS nb_clients, quotient(sum(montant_ttc), count(*)) AS panier_moyen
    FROM delivered_orders
    WHERE id_region IS NOT NULL
    GROUP BY ALL
)
