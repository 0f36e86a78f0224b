WITH daily AS (
    SELECT p.*, landed_at::DATE AS date_debut, [categorie, sous_categorie, fournisseur, est_actif::TEXT] AS tracked
    FROM ventes_clean_produits p JOIN raw_produits USING (row_no)
    WHERE id_produit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produit, date_debut ORDER BY row_no DESC, entry_no DESC) = 1
), changes AS (
    SELECT *, first_value(nom) OVER (PARTITION BY id_produit ORDER BY date_debut DESC) AS nom_produit
    FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id_produit ORDER BY date_debut)
)
SELECT id_produit AS id_produit_nk, row_number() OVER in_time::INT AS version_no, nom_produit, categorie, sous_categorie,
       fournisseur, est_actif, date_debut, lead(date_debut, 1, DATE '9999-12-31') OVER in_time AS date_fin,
       lead(date_debut) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY id_produit ORDER BY date_debut)
