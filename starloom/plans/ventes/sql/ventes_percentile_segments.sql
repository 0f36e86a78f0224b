-- A revenue reaches an interpolated percentile exactly if it reaches the next revenue at or above it.
WITH clients AS (
    SELECT id_client, count(*) AS orders, sum(montant_ttc) AS revenue FROM delivered_orders GROUP BY 1
), placed AS (
    SELECT *, count(*) OVER (ORDER BY revenue) - 1 AS last_place, count(*) OVER () - 1 AS top_place FROM clients
), segments AS (
    SELECT CASE WHEN 10 * last_place >= 7 * top_place THEN 'Gold' WHEN 10 * last_place >= 3 * top_place THEN 'Silver'
                ELSE 'Bronze' END AS segment_client,
           sum(orders)::BIGINT AS nb_commandes, count(*) AS nb_clients, cents(sum(revenue)) AS ca_total
    FROM placed
    GROUP BY 1
)
SELECT *, quotient(ca_total, nb_commandes) AS panier_moyen, quotient(100 * ca_total, sum(ca_total) OVER ()) AS pct_ca
FROM segments
