-- Every row of the order file with its cleaned values, before any is dropped.
WITH spellings AS (
    SELECT lower(strip(name)) AS spelling, arg_min(nom_ville_standard, row_no) AS city
    FROM (SELECT *, unnest(list_append(coalesce(alias_ville, []), nom_ville_standard)) AS name FROM ref_regions)
    WHERE strip(name) <> ''
    GROUP BY 1
), typed AS (
    SELECT row_no, id_commande, id_client, id_produit, read_date(date_commande) AS date_commande,
           read_number(quantite) AS quantite, read_number(prix_unitaire) AS prix_unitaire,
           CASE WHEN lower(strip(statut)) IN ('livré', 'livre', 'delivered', 'done') THEN 'livré'
                WHEN lower(strip(statut)) IN ('ko', 'annulé', 'annule', 'cancelled') THEN 'annulé'
                WHEN lower(strip(statut)) IN ('ok', 'pending') THEN 'en_cours'
                WHEN lower(strip(statut)) IN ('returned', 'retourné', 'retourne') THEN 'retourné'
                ELSE 'inconnu' END AS statut,
           coalesce(city, 'Non renseignée') AS ville_livraison, mode_paiement,
           coalesce(nullif(strip(c.id_livreur), ''), '-1') AS id_livreur, read_date(date_livraison) AS date_livraison,
           coalesce(strip(c.id_livreur), '') = '' AS lacks_courier
    FROM ventes_read_csv c LEFT JOIN spellings ON spelling = lower(strip(ville_livraison))
)
SELECT *, row_no = max(row_no) OVER (PARTITION BY id_commande) AS is_last,
       coalesce(date_commande IS NOT NULL AND quantite > 0 AND prix_unitaire > 0, false) AS is_valid
FROM typed
