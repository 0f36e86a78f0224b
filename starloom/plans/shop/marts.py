"""Materialized data marts for shop reporting. They cover sold lines only."""

from pyspark.sql import DataFrame

from starloom.operators.ranking import rank_descending
from starloom.plans.marts import Mart, rebuild_marts
from starloom.plans.shop.dimensions import dim_carrier
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales, WarehouseSales
from starloom.sources.warehouse import Warehouse


def build_monthly_mart(sales: Sales) -> DataFrame:
    """Aggregate revenue, buyers, volume and average order value by month, Ramadan flag, delivery region and category."""
    return sales.summarize(
        by={
            "annee": "year",
            "mois": "month",
            "libelle_mois": "month_name",
            "periode_ramadan": "is_ramadan",
            "region_admin": "region",
            "zone_geo": "country",
            "categorie": "category",
        },
        measures={
            "ca_ttc": "revenue",
            "ca_ht": "revenue_before_tax",
            "nb_clients_actifs": "buyer_count",
            "volume_vendu": "quantity_sold",
            "panier_moyen": "basket",
            "nb_commandes": "order_count",
        },
        where=IS_SOLD,
    )


def build_top_products_mart(sales: Sales) -> DataFrame:
    """Rank all products by revenue within each quarter, delivery city and category."""
    products = sales.summarize(
        by={
            "annee": "year",
            "trimestre": "quarter",
            "ville": "city",
            "nom_produit": "product_name",
            "categorie": "category",
            "marque": "brand",
        },
        measures={
            "qte_totale": "quantity_sold",
            "ca_total": "revenue",
            "nb_clients_distincts": "buyer_count",
        },
        where=IS_SOLD,
    )
    return rank_descending(
        products,
        ["annee", "trimestre", "ville", "categorie"],
        "ca_total",
        "rang_dans_categorie",
    )


def build_carrier_mart(sales: Sales) -> DataFrame:
    """Aggregate delays and late deliveries by carrier, delivery region and month, excluding lines with a null delay."""
    return sales.summarize(
        by={
            "nom_livreur": "shipping_company",
            "zone_couverture": "region",
            "annee": "year",
            "mois": "month",
        },
        measures={
            "nb_livraisons": "line_count",
            "delai_moyen_jours": "avg_delay_days",
            "nb_livraisons_retard": "late_lines",
            "taux_retard_pct": "late_pct",
        },
        where=f"{IS_SOLD} AND delivery_delay_days IS NOT NULL",
    )


def refresh_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild and validate the carrier dimension and the three marts from the loaded star schema."""
    sales = WarehouseSales(warehouse)
    marts = {
        "dim_carrier": Mart(lambda: dim_carrier(warehouse["dim_delivery"])),
        "mart_monthly": Mart(lambda: build_monthly_mart(sales), "ca_ttc"),
        "mart_top_products": Mart(lambda: build_top_products_mart(sales), "ca_total"),
        "mart_carriers": Mart(lambda: build_carrier_mart(sales), "nb_livraisons"),
    }
    return rebuild_marts(warehouse, marts)
