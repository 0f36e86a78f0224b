SELECT *, delai_livraison_jours AS delay, (delai_livraison_jours > 3)::INT AS late
FROM wide_orders
WHERE statut_commande IN ('livré', 'retourné') AND delay IS NOT NULL
