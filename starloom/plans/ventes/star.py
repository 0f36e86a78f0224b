"""Build the order star schema from a feed and load it into a warehouse."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from starloom.concurrency import LazyTables, run_for_each
from starloom.operators.frames import observe_metrics, project
from starloom.plans.policy import AS_OF
from starloom.plans.ventes import cleaning, dimensions
from starloom.plans.ventes.fact import (
    DROP_REASONS,
    FACT_COLUMNS,
    FACT_PARTITION,
    resolve_surrogate_keys,
    with_amounts,
)
from starloom.sources.catalog import read_catalog
from starloom.sources.feed import Feed
from starloom.sources.scratch import stage
from starloom.sources.warehouse import LOAD_ID, Warehouse

logger = logging.getLogger(__name__)

DIMENSIONS = ("dim_temps", "dim_client", "dim_produit", "dim_region", "dim_livreur")
FACT = "fait_ventes"

_SURROGATE_KEY_TABLES = ("dim_client", "dim_produit", "dim_region", "courier_keys")


class OrderStar(LazyTables):
    """Lazily built dimensions and their cleaned source tables, accessed by name. Each file is parsed once."""

    def __init__(
        self, feed: Feed, as_of: date = AS_OF, catalog_dir: str | None = None
    ) -> None:
        """If `catalog_dir` is set, the parsed catalog and the list of malformed documents are written there."""
        super().__init__(feed.spark, self._build_table)
        self.feed = feed
        self._as_of = as_of
        self._catalog_dir = catalog_dir

    def fact(self) -> DataFrame:
        """Build the fact table without writing it."""
        key_tables = self.several(_SURROGATE_KEY_TABLES)
        return with_amounts(
            resolve_surrogate_keys(self["orders"], key_tables).filter(
                "drop_reason IS NULL"
            )
        ).select(*FACT_COLUMNS)

    def load(self, warehouse: Warehouse) -> Warehouse:
        """Overwrite the fact table and the dimensions it references, publishing only after all are written."""
        metadata = {LOAD_ID: uuid4().hex}

        def write_draft(table: str) -> Callable[[], None]:
            if table == FACT:
                return self._draft_fact(warehouse, metadata)
            return warehouse.draft(table, self[table], notes=metadata)

        for publish in run_for_each(
            self.spark, (*DIMENSIONS, FACT), write_draft
        ).values():
            publish()
        return warehouse

    def _draft_fact(
        self, warehouse: Warehouse, metadata: Mapping[str, str]
    ) -> Callable[[], None]:
        """Write the facts with a load timestamp, log dropped order counts by reason and return a publish callback."""
        key_tables = self.several(_SURROGATE_KEY_TABLES)
        # Rebalance by date to reduce the file count and keep min/max date statistics tight; skewed dates are split.
        rebalanced = resolve_surrogate_keys(self["orders"], key_tables).hint(
            "rebalance", "id_date"
        )
        rebalanced, drop_metrics = observe_metrics(
            rebalanced,
            **{
                reason: f"count_if(drop_reason = '{reason}')" for reason in DROP_REASONS
            },
        )
        extra_columns = {
            "date_chargement": "current_timestamp()",
            FACT_PARTITION: "year(date_commande)",
        }
        facts = project(
            with_amounts(rebalanced.filter("drop_reason IS NULL")),
            *FACT_COLUMNS,
            **extra_columns,
        )
        publish = warehouse.draft(
            FACT,
            facts.sortWithinPartitions(FACT_PARTITION, "id_date"),
            FACT_PARTITION,
            metadata,
        )
        logger.info("Clean orders left out of %s: %s", FACT, drop_metrics.get)
        return publish

    def _build_table(self, table: str) -> DataFrame:
        feed = self.feed
        match table:
            case "latest_orders":
                return stage(cleaning.get_latest_orders(feed["raw_commandes"]), table)
            case "orders":
                return cleaning.filter_valid_orders(
                    self["latest_orders"], feed["ref_regions"]
                )
            case "clients":
                return stage(
                    cleaning.clean_clients(feed["raw_clients"], self._as_of), table
                )
            case "entries":
                return read_catalog(
                    feed["raw_produits"].select("row_no", "body"), self._catalog_dir
                )
            case "courier_keys":
                return dimensions.build_courier_keys(self["orders"])
            case "dim_temps":
                return dimensions.build_calendar(self.spark)
            case "dim_client":
                return dimensions.dim_client(
                    self["clients"], self["orders"], feed["ref_regions"], self._as_of
                )
            case "dim_produit":
                return dimensions.dim_produit(cleaning.clean_products(self["entries"]))
            case "dim_region":
                return dimensions.dim_region(feed["ref_regions"])
            case "dim_livreur":
                return dimensions.enrich_couriers(
                    self["courier_keys"], feed["ref_livreurs"]
                )
        raise KeyError(table)
