SELECT row_number() OVER (ORDER BY shipping_company) AS id_livreur, shipping_company AS nom_livreur,
       'Transporteur partenaire' AS type_transport,
       array_to_string(list_sort(list(DISTINCT delivery_region)), ', ') AS zone_couverture
FROM shop_dim_delivery
GROUP BY shipping_company
