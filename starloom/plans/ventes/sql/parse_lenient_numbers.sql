SELECT *, coalesce(trunc(quantite), 0)::INT AS whole_quantity
FROM (SELECT row_no, read_number(quantite) AS quantite, read_number(prix_unitaire) AS prix_unitaire FROM raw_commandes)
