SELECT cents(sum(montant_ttc)) AS ca_total, count(*) AS nb_commandes, count(DISTINCT id_client) AS nb_clients,
       quotient(ca_total, count(*)) AS panier_moyen,
       quotient(100 * count(*) FILTER (statut_commande = 'retourné'), count(*)) AS taux_retour_pct,
       quotient(sum(delai_livraison_jours), count(delai_livraison_jours)) AS delai_moyen_jours,
       CASE WHEN ca_total < 1000 THEN round(ca_total, 0)::TEXT
            WHEN ca_total < 1000000 THEN round(ca_total * 0.001, 1) || ' K'
            ELSE quotient(ca_total, 1000000) || ' M' END AS ca_label
FROM ventes_fact
