SELECT row_no, cell(id_commande) AS id_commande, cell(id_client) AS id_client, cell(id_produit) AS id_produit,
       cell(date_commande) AS date_commande, cell(quantite) AS quantite, cell(prix_unitaire) AS prix_unitaire,
       cell(statut) AS statut, cell(ville_livraison) AS ville_livraison, cell(mode_paiement) AS mode_paiement,
       cell(id_livreur) AS id_livreur, cell(date_livraison) AS date_livraison
FROM raw_commandes
