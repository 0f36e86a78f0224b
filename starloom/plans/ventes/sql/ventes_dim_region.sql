SELECT row_number() OVER (ORDER BY nom_ville_standard) AS id_region, nom_ville_standard AS ville, province, region_admin,
       zone_geo, 'Maroc' AS pays
FROM (SELECT DISTINCT ON (nom_ville_standard) * FROM ref_regions ORDER BY row_no)
