"""Columns, dimensions and measures available for querying the order fact table."""

from starloom.functions.numbers import MONEY_TYPE
from starloom.operators.measures import MeasureCatalog, RatioMeasure, AggregateMeasure
from starloom.plans.policy import LATE_AFTER_DAYS

DELIVERED = "statut_commande = 'livré'"

# Delivered or returned orders with a known delivery date.
ARRIVED = (
    "statut_commande IN ('livré', 'retourné') AND delai_livraison_jours IS NOT NULL"
)

# Orders whose city is not in the reference data have a null region.
HAS_REGION = "region_admin IS NOT NULL"

FACT_COLUMNS = (
    *(
        "id_commande",
        "id_client_nk",
        "id_produit_nk",
        "ville",
        "id_livreur_nk",
        "statut_commande",
    ),
    *("quantite_vendue", "montant_ht", "montant_ttc", "delai_livraison_jours"),
)
DATE_ATTRIBUTES = (
    *(
        "date_complete",
        "annee",
        "trimestre",
        "mois",
        "libelle_mois",
        "semaine",
        "libelle_jour",
    ),
    *("est_weekend", "est_ferie", "periode_ramadan"),
)
# Maps the client's home location aliases to client dimension columns. In queries, `ville` and `region_admin` are the delivery location.
CLIENT_LOCATION_COLUMNS = {"ville_client": "ville", "region_client": "region_admin"}
CLIENT_PROFILE_ATTRIBUTES = (
    "nom_complet",
    "tranche_age",
    "sexe",
    "canal_acquisition",
    *CLIENT_LOCATION_COLUMNS,
)
CLIENT_ATTRIBUTES = ("segment_client", "est_actif", *CLIENT_PROFILE_ATTRIBUTES)
PRODUCT_ATTRIBUTES = (
    "nom_produit",
    "categorie",
    "sous_categorie",
    "marque",
    "fournisseur",
    "origine_pays",
)
REGION_ATTRIBUTES = ("province", "region_admin", "zone_geo")
COURIER_ATTRIBUTES = ("nom_livreur", "type_transport", "zone_couverture")

ORDER_CATALOG = MeasureCatalog(
    columns=(
        *FACT_COLUMNS,
        *DATE_ATTRIBUTES,
        *CLIENT_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        *REGION_ATTRIBUTES,
        *COURIER_ATTRIBUTES,
    ),
    dimensions={},
    measures={
        "nb_commandes": AggregateMeasure("count(*)"),
        "ca_ttc": AggregateMeasure("sum(montant_ttc)", MONEY_TYPE),
        "ca_ht": AggregateMeasure("sum(montant_ht)", MONEY_TYPE),
        "volume_vendu": AggregateMeasure("sum(quantite_vendue)"),
        "nb_retours": AggregateMeasure("count_if(statut_commande = 'retourné')"),
        "nb_retards": AggregateMeasure(
            f"count_if(delai_livraison_jours > {LATE_AFTER_DAYS})"
        ),
        "nb_delais": AggregateMeasure("count(delai_livraison_jours)"),
        "jours_attente": AggregateMeasure("sum(delai_livraison_jours)"),
        "nb_clients": AggregateMeasure("count(DISTINCT id_client_nk)", additive=False),
        "delai_moyen_brut": AggregateMeasure(
            "avg(delai_livraison_jours)", "DOUBLE", additive=False
        ),
        "panier_moyen": RatioMeasure("ca_ttc", "nb_commandes"),
        "delai_moyen": RatioMeasure("jours_attente", "nb_delais"),
        "taux_retour_pct": RatioMeasure("nb_retours", "nb_commandes", 100),
        "taux_retard_pct": RatioMeasure("nb_retards", "nb_commandes", 100),
    },
)
