SELECT *, quotient(ca_total, nb_commandes) AS panier_moyen, quotient(100 * ca_total, sum(ca_total) OVER ()) AS pct_ca
FROM (
    SELECT segment_client, count(*) AS nb_commandes, cents(sum(montant_ttc)) AS ca_total
    FROM delivered_orders
    WHERE est_actif
    GROUP BY ALL
)
