WITH latest AS (
    SELECT * FROM ventes_clean_clients
    WHERE id_client IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY date_inscription DESC NULLS FIRST, row_no DESC) = 1
), spending AS (
    SELECT id_client, sum(quantite::DECIMAL(20,4) * prix_unitaire) AS spent FROM ventes_clean_commandes GROUP BY 1
)
SELECT row_number() OVER (ORDER BY id_client) AS id_client_sk, id_client AS id_client_nk,
       strip(concat(prenom, ' ', nom)) AS nom_complet, tranche_age, if(sexe = 'inconnu', '?', sexe) AS sexe, ville,
       coalesce(region_admin, 'Inconnue') AS region_admin,
       CASE WHEN spent >= 15000 THEN 'Gold' WHEN spent >= 5000 THEN 'Silver' ELSE 'Bronze' END AS segment_client,
       canal_acquisition, DATE '2026-05-26' AS date_debut, DATE '9999-12-31' AS date_fin, true AS est_actif
FROM latest LEFT JOIN spending USING (id_client) LEFT JOIN ventes_dim_region USING (ville)
