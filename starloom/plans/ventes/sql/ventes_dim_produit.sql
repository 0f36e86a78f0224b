SELECT row_number() OVER (ORDER BY id_produit) AS id_produit_sk, id_produit AS id_produit_nk, nom AS nom_produit, categorie,
       sous_categorie, marque, fournisseur, prix_catalogue AS prix_standard, origine_pays, date_creation AS date_debut,
       DATE '9999-12-31' AS date_fin, est_actif
FROM (
    SELECT * FROM ventes_clean_produits
    WHERE id_produit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produit ORDER BY row_no DESC, entry_no DESC) = 1
)
