-- The order fact with the attributes of its dimensions.
SELECT f.*, date_complete, annee, trimestre, mois, libelle_mois, periode_ramadan, segment_client, c.est_actif,
       nom_produit, categorie, marque, r.region_admin, zone_geo, nom_livreur, type_transport, zone_couverture
FROM ventes_fact f
JOIN ventes_dim_temps USING (id_date)
JOIN ventes_dim_client c ON id_client_sk = id_client
JOIN ventes_dim_produit ON id_produit_sk = id_produit
JOIN ventes_dim_livreur USING (id_livreur)
LEFT JOIN ventes_dim_region r USING (id_region)
