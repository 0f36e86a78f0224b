"""Reporting views of the order fact table, backed by the raw feed or a loaded warehouse.

Both views return the same results. The feed-backed view computes only the requested attributes
and does not generate surrogate keys.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from starloom.operators.frames import with_columns, project
from starloom.operators.joins import distinct_keys, skew_aware_join
from starloom.operators.measures import FactView
from starloom.plans.ventes import cleaning, dimensions, measures
from starloom.plans.ventes.fact import (
    FACT_PARTITION,
    IS_FACT_ELIGIBLE,
    to_fact_columns,
    with_amounts,
)
from starloom.plans.ventes.star import FACT
from starloom.sources.catalog import extract_catalog_entries
from starloom.sources.feed import Feed
from starloom.sources.scratch import stage
from starloom.sources.warehouse import Warehouse


class Orders(FactView):
    """Base view of the order fact table joined to its dimension attributes."""

    catalog = measures.ORDER_CATALOG


class FeedOrders(Orders):
    """Orders computed from the raw tables. If given, `latest_orders` is used in place of the raw orders."""

    def __init__(self, feed: Feed, latest_orders: DataFrame | None = None) -> None:
        self._feed = feed
        self._latest = (
            latest_orders
            if latest_orders is not None
            else cleaning.get_latest_orders(feed["raw_commandes"])
        )

    def rows(self, *columns: str) -> DataFrame:
        requested, feed = set(columns), self._feed
        needs_region = bool(requested.intersection(measures.REGION_ATTRIBUTES))
        orders = cleaning.filter_valid_orders(
            self._latest,
            feed["ref_regions"] if needs_region or "ville" in requested else None,
        )
        if "segment_client" in requested:
            orders = stage(orders.drop("mode_paiement"), "orders")
        facts = to_fact_columns(orders).filter(IS_FACT_ELIGIBLE)
        facts = skew_aware_join(
            facts, self._products(requested), "id_produit_nk", "inner"
        )
        facts = skew_aware_join(
            facts, self._clients(requested, orders), "id_client_nk", "inner"
        )
        if needs_region:
            facts = skew_aware_join(
                facts, dimensions.deduplicate_cities(feed["ref_regions"]), "ville"
            )
        if requested.intersection(measures.COURIER_ATTRIBUTES):
            facts = dimensions.enrich_couriers(facts, feed["ref_livreurs"])
        date_exprs = dimensions.day_attributes("date_commande")
        return project(
            with_amounts(facts),
            **{name: date_exprs.get(name, name) for name in columns},
        )

    def _products(self, requested: set[str]) -> DataFrame:
        entries = extract_catalog_entries(
            self._feed["raw_produits"].select("row_no", "body")
        )
        if attributes := [
            name for name in measures.PRODUCT_ATTRIBUTES if name in requested
        ]:
            return dimensions.get_latest_products(
                cleaning.standardize_products(entries)
            ).select("id_produit_nk", *attributes)
        return distinct_keys(entries, "id_produit").toDF("id_produit_nk")

    def _clients(self, requested: set[str], orders: DataFrame) -> DataFrame:
        clients = cleaning.clean_clients(self._feed["raw_clients"])
        if profile_columns := _map_attributes_to_columns(
            measures.CLIENT_PROFILE_ATTRIBUTES, requested
        ):
            clients = project(
                dimensions.build_client_profiles(clients, self._feed["ref_regions"]),
                "id_client",
                **profile_columns,
            )
        else:
            clients = distinct_keys(clients, "id_client")
        if "segment_client" in requested:
            clients = dimensions.with_segment(clients, orders)
        return with_columns(clients, est_actif="true").withColumnRenamed(
            "id_client", "id_client_nk"
        )


class WarehouseOrders(Orders):
    """Orders read from the star schema in the warehouse."""

    # Dimension table -> (foreign key in the fact table, dimension key, available attributes).
    _DIMENSIONS = {
        "dim_region": ("id_region", "id_region", measures.REGION_ATTRIBUTES),
        "dim_livreur": ("id_livreur", "id_livreur", measures.COURIER_ATTRIBUTES),
        "dim_produit": ("id_produit", "id_produit_sk", measures.PRODUCT_ATTRIBUTES),
        "dim_client": ("id_client", "id_client_sk", measures.CLIENT_ATTRIBUTES),
    }

    def __init__(self, warehouse: Warehouse) -> None:
        self._tables = warehouse.read_together((FACT, "dim_temps", *self._DIMENSIONS))

    def rows(self, *columns: str) -> DataFrame:
        facts = self._tables[FACT]
        if set(columns).intersection(measures.DATE_ATTRIBUTES):
            # Include the year in the join key so that calendar filters can prune fact partitions.
            calendar = with_columns(
                self._tables["dim_temps"], **{FACT_PARTITION: "annee"}
            )
            facts = skew_aware_join(facts, calendar, [FACT_PARTITION, "id_date"])
        for table, (foreign_key, dim_key, attributes) in self._DIMENSIONS.items():
            if dim_columns := _map_attributes_to_columns(attributes, columns):
                facts = skew_aware_join(
                    facts,
                    project(
                        self._tables[table], **dim_columns, **{foreign_key: dim_key}
                    ),
                    foreign_key,
                )
        return facts.select(*columns)


def _map_attributes_to_columns(
    attributes: Iterable[str], requested: Collection[str]
) -> dict[str, str]:
    """Map each requested attribute of a dimension to its source column."""
    return {
        name: measures.CLIENT_LOCATION_COLUMNS.get(name, name)
        for name in attributes
        if name in requested
    }
