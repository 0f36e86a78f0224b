WITH documents AS (
    SELECT row_no, CASE WHEN json_valid(body) THEN json_extract(body, '$.produits[*]') END AS entries FROM raw_produits
), entries AS (
    SELECT row_no, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM documents
    WHERE list_bool_and(list_transform(entries, lambda x: json_type(x) = 'OBJECT'))
)
SELECT row_no, entry_no, entry ->> 'id_produit' AS id_produit, entry ->> 'nom' AS nom, entry ->> 'categorie' AS categorie,
       entry ->> 'sous_categorie' AS sous_categorie, entry ->> 'marque' AS marque, entry ->> 'fournisseur' AS fournisseur,
       read_number(entry ->> 'prix_catalogue') AS prix_catalogue, entry ->> 'origine_pays' AS origine_pays,
       entry ->> 'date_creation' AS date_creation, entry ->> 'actif' AS actif
FROM entries
