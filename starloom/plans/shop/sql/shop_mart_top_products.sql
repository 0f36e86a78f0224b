SELECT *, rank() OVER (PARTITION BY annee, trimestre, ville, categorie ORDER BY ca_total DESC)::INT AS rang_dans_categorie
FROM (
    SELECT year(order_date)::INT AS annee, quarter(order_date)::INT AS trimestre, city AS ville, product_name AS nom_produit,
           category AS categorie, brand AS marque, sum(quantity)::BIGINT AS qte_totale, cents(sum(total_amount)) AS ca_total,
           count(DISTINCT customer_id) AS nb_clients_distincts
    FROM sold_lines
    GROUP BY ALL
)
