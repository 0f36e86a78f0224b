SELECT *, rank() OVER (PARTITION BY annee, trimestre, categorie ORDER BY ca_total DESC)::INT AS rang_dans_categorie
FROM (
    SELECT annee, trimestre, nom_produit, categorie, marque, sum(quantite_vendue)::BIGINT AS qte_totale,
           cents(sum(montant_ttc)) AS ca_total, count(DISTINCT id_client) AS nb_clients_distincts
    FROM delivered_orders
    GROUP BY ALL
)
