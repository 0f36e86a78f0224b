SELECT row_number() OVER (ORDER BY seen.id) AS id_livreur, seen.id AS id_livreur_nk,
       coalesce(nom_livreur, 'Livreur ' || if(seen.id = '-1', 'inconnu', seen.id)) AS nom_livreur,
       coalesce(type_transport, 'Inconnu') AS type_transport, coalesce(zone_couverture, 'Inconnue') AS zone_couverture
FROM (SELECT id_livreur AS id FROM ventes_clean_commandes UNION SELECT '-1') seen
LEFT JOIN ref_livreurs listed ON listed.id_livreur = nullif(seen.id, '-1')
