WITH described AS (
    SELECT * REPLACE (
        CASE WHEN lower(strip(categorie)) IN ('electronique', 'électronique', 'electronics') THEN 'Electronique'
             WHEN lower(strip(categorie)) IN ('mode', 'fashion') THEN 'Mode'
             WHEN lower(strip(categorie)) IN ('alimentation', 'food') THEN 'Alimentation' ELSE 'Inconnue' END AS categorie
    )
    FROM ventes_read_catalog
), medians AS (
    SELECT categorie, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5 AS middle
    FROM (SELECT categorie, list_sort(list(prix_catalogue)) AS prices FROM described WHERE prix_catalogue IS NOT NULL GROUP BY 1)
)
SELECT row_no, entry_no, id_produit, nom, categorie, sous_categorie, marque, fournisseur,
       cents(coalesce(prix_catalogue, middle, 100))::DECIMAL(12,2) AS prix_catalogue, origine_pays,
       coalesce(read_date(date_creation), DATE '2024-01-01') AS date_creation,
       coalesce(lower(strip(actif)), '') NOT IN ('0', 'false', 'faux', 'non', 'inactive', 'inactif') AS est_actif
FROM described LEFT JOIN medians USING (categorie)
