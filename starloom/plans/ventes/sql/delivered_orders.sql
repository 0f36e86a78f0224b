SELECT * FROM wide_orders WHERE statut_commande = 'livré'
