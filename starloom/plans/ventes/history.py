"""SCD Type 2 product history, and revenue by product category at the time of sale."""

from pyspark.sql import DataFrame

from starloom.operators.frames import with_columns, project
from starloom.operators.history import Scd2Table, join_as_of
from starloom.plans.ventes.cleaning import standardize_products
from starloom.plans.ventes.measures import DELIVERED, ORDER_CATALOG
from starloom.plans.ventes.orders import Orders
from starloom.sources.catalog import extract_catalog_entries

# Category, supplier and status changes create a new version (Type 2). Name changes overwrite all versions (Type 1).
PRODUCT_HISTORY = Scd2Table(
    "product_history",
    "id_produit_nk",
    ("categorie", "sous_categorie", "fournisseur", "est_actif"),
    ("nom_produit",),
)


def build_product_updates(documents: DataFrame) -> DataFrame:
    """Convert catalog exports into update rows for `PRODUCT_HISTORY`."""
    return project(
        standardize_products(extract_catalog_entries(documents)),
        *PRODUCT_HISTORY.tracked,
        id_produit_nk="id_produit",
        nom_produit="nom",
        landed_on="date(landed_at)",
        sequence="struct(row_no, entry_no)",
    )


def revenue_by_historical_category(
    orders: Orders, product_history: DataFrame
) -> DataFrame:
    """Aggregate delivered revenue by year, product category as of the order date, and current category."""
    measures = ["nb_commandes", "ca_ttc"]
    current_category = "max_by(categorie, version_no) OVER (PARTITION BY id_produit_nk)"
    versions = with_columns(
        product_history, categorie_at_sale="categorie", categorie_now=current_category
    )
    # Pre-aggregate to limit join skew: even a best-seller contributes at most one row per calendar day.
    daily_sales = orders.summarize(
        measures, ["id_produit_nk", "date_complete", "annee"], DELIVERED
    )
    joined = join_as_of(daily_sales, versions, "id_produit_nk", "date_complete")
    return ORDER_CATALOG.roll_up(
        joined, ["annee", "categorie_at_sale", "categorie_now"], measures
    )
