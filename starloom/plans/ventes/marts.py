"""Data marts built from the order star schema."""

from pyspark.sql import DataFrame

from starloom.operators.ranking import rank_descending
from starloom.plans.marts import Mart, rebuild_marts
from starloom.plans.ventes.measures import ARRIVED, DELIVERED, HAS_REGION
from starloom.plans.ventes.orders import Orders, WarehouseOrders
from starloom.sources.warehouse import Warehouse


def monthly(orders: Orders) -> DataFrame:
    """Aggregate delivered revenue, clients, volume and average order value by month, region and category.

    Ramadan and non-Ramadan days of the same month are reported in separate rows.
    """
    return orders.summarize(
        by=[
            "annee",
            "mois",
            "libelle_mois",
            "periode_ramadan",
            "region_admin",
            "zone_geo",
            "categorie",
        ],
        measures={
            "ca_ttc": "ca_ttc",
            "ca_ht": "ca_ht",
            "nb_clients_actifs": "nb_clients",
            "volume_vendu": "volume_vendu",
            "panier_moyen": "panier_moyen",
            "nb_commandes": "nb_commandes",
        },
        where=f"{DELIVERED} AND {HAS_REGION}",
    )


def build_top_products_mart(orders: Orders) -> DataFrame:
    """Rank all products by delivered revenue within each quarter and category."""
    product_sales = orders.summarize(
        by=["annee", "trimestre", "nom_produit", "categorie", "marque"],
        measures={
            "qte_totale": "volume_vendu",
            "ca_total": "ca_ttc",
            "nb_clients_distincts": "nb_clients",
        },
        where=DELIVERED,
    )
    return rank_descending(
        product_sales,
        ["annee", "trimestre", "categorie"],
        "ca_total",
        "rang_dans_categorie",
    )


def build_courier_mart(orders: Orders) -> DataFrame:
    """Aggregate delivery times and late deliveries by courier and month."""
    return orders.summarize(
        by=["nom_livreur", "zone_couverture", "annee", "mois"],
        measures={
            "nb_livraisons": "nb_commandes",
            "delai_moyen_jours": "delai_moyen_brut",
            "nb_livraisons_retard": "nb_retards",
            "taux_retard_pct": "taux_retard_pct",
        },
        where=ARRIVED,
    )


def refresh_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the three marts from the loaded star schema and validate them."""
    orders = WarehouseOrders(warehouse)
    marts = {
        "mart_monthly": Mart(lambda: monthly(orders), "ca_ttc"),
        "mart_top_products": Mart(lambda: build_top_products_mart(orders), "ca_total"),
        "mart_couriers": Mart(lambda: build_courier_mart(orders), "nb_livraisons"),
    }
    return rebuild_marts(warehouse, marts)
