SELECT row_number() OVER (ORDER BY ca_total DESC, nom_produit NULLS LAST, categorie, marque NULLS LAST)::INT AS rang, *
FROM (
    SELECT nom_produit, categorie, marque, sum(quantite_vendue)::BIGINT AS qte_totale, cents(sum(montant_ttc)) AS ca_total
    FROM delivered_orders
    WHERE ville = 'Zelmara'
    GROUP BY ALL
)
QUALIFY rang <= 20
