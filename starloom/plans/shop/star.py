"""Build the shop star schema from a feed and load it into a warehouse."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from starloom.concurrency import LazyTables, run_for_each
from starloom.functions.dates import date_key
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.plans.policy import AS_OF
from starloom.plans.shop import dimensions
from starloom.plans.shop.cleaning import (
    ORDER_ATTRIBUTES,
    CleanShopTables,
    get_latest_returns,
)
from starloom.plans.shop.issues import build_issue_log
from starloom.plans.shop.lines import (
    UNKNOWN_DELIVERY,
    UNKNOWN_PAYMENT,
    attach_returns,
    allocate_payment,
    with_delivery,
    with_payment,
    with_segment,
    with_order_totals,
)
from starloom.plans.shop.schema import (
    DIMENSIONS,
    FACT_TABLE,
    FACT_PARTITION,
    STAR_SCHEMAS,
)
from starloom.session import compact_parquet
from starloom.sources.feed import SHOP_SCHEMAS, Feed, get_primary_key
from starloom.sources.scratch import stage, staging_area
from starloom.sources.warehouse import LOAD_ID, Warehouse

_SURROGATE_KEYS = {
    "shop_customers": "customer_key",
    "shop_products": "product_key",
    "shop_order_items": "sales_key",
}
_ORDER_DIMENSIONS = ("dim_region", "dim_payment", "dim_delivery")

# Cleaned columns that no star table uses. Dropping them before staging avoids computing them.
_EXCLUDED_COLUMNS = (
    "email",
    "phone",
    "birth_date",
    "price",
    "created_at",
    "payment_date",
    "return_date",
)


def add_surrogate_key(rows: DataFrame, table: str) -> DataFrame:
    """Add a surrogate key to cleaned customers, products or order lines."""
    return add_sequential_id(
        rows.drop(*_EXCLUDED_COLUMNS), [get_primary_key(table)], _SURROGATE_KEYS[table]
    )


def fact_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one fact row per order line from the cleaned tables (with surrogate keys) and order-level dimensions.

    Order-level attributes are looked up once per order, and `product_key` is added to the lines during
    cleaning. Lines therefore need only one more join, unless their order has returns.
    If `tables` includes `totalled_orders`, it is used to avoid re-aggregating the lines.
    """
    lines = tables["shop_order_items"]
    orders = (
        tables["totalled_orders"]
        if "totalled_orders" in tables
        else _select_order_headers(tables["shop_orders"])
    )
    orders = skew_aware_join(
        orders,
        tables["shop_customers"].select("customer_id", "customer_key"),
        "customer_id",
    )
    if "totalled_orders" not in tables:
        orders = with_order_totals(orders, lines)
    orders = with_payment(orders, tables["shop_payments"])
    orders = with_delivery(orders, tables["shop_deliveries"], "delivery_delay_days")
    region_lookup = project(
        tables["dim_region"],
        "region_key",
        delivery_city="city",
        delivery_region="region",
    )
    orders = skew_aware_join(
        orders, region_lookup, ["delivery_city", "delivery_region"]
    )
    orders = skew_aware_join(orders, tables["dim_payment"], list(UNKNOWN_PAYMENT))
    orders = skew_aware_join(orders, tables["dim_delivery"], list(UNKNOWN_DELIVERY))

    facts = attach_returns(
        lines.drop(*ORDER_ATTRIBUTES), get_latest_returns(tables["shop_returns"])
    )
    facts = skew_aware_join(
        facts, with_columns(orders, date_key=date_key("order_date")), "order_id"
    )
    return allocate_payment(facts).select(*STAR_SCHEMAS[FACT_TABLE])


def with_order_year(facts: DataFrame) -> DataFrame:
    """Add the `order_year` partition column to the fact rows."""
    return with_columns(facts, **{FACT_PARTITION: "int(date_key DIV 10000)"})


class ShopStar(LazyTables):
    """Lazily built star tables and cleaned source tables, keyed by name. Each source table is cleaned once."""

    def __init__(self, feed: Feed, as_of: date = AS_OF) -> None:
        super().__init__(feed.spark, self._build_table)
        self._clean = CleanShopTables(
            feed, _stage_clean_table, as_of, flag_returns=True, bare_lines=True
        )

    def _build_table(self, table: str) -> DataFrame:
        match table:
            case "totalled_orders":
                return stage(
                    with_order_totals(
                        _select_order_headers(self["shop_orders"]),
                        self["shop_order_items"],
                    ),
                    table,
                )
            case "dim_customer":
                customers = with_segment(
                    self["shop_customers"], self["totalled_orders"], "order_total"
                )
                return dimensions.dim_customer(customers)
            case "dim_product":
                return dimensions.dim_product(self["shop_products"])
            case "dim_date":
                return dimensions.dim_date(self["shop_orders"])
            case "dim_region":
                return dimensions.dim_region(
                    self["shop_customers"], self["shop_deliveries"]
                )
            case "dim_payment":
                return dimensions.dim_payment(self["shop_payments"])
            case "dim_delivery":
                return dimensions.dim_delivery(self["shop_deliveries"])
            case "quality_issues":
                return build_issue_log(self._clean)
            case "fact_sales":
                return fact_sales(
                    self.several([*_ORDER_DIMENSIONS, *SHOP_SCHEMAS, "totalled_orders"])
                )
        return self._clean[table]


def load_star(feed: Feed, warehouse: Warehouse, with_issues: bool = False) -> Warehouse:
    """Run a full refresh from a feed, replacing the fact table along with the dimensions its keys reference."""
    with staging_area(feed.spark), compact_parquet(feed.spark):
        store_tables(
            warehouse,
            ShopStar(feed).table,
            STAR_SCHEMAS if with_issues else (*DIMENSIONS, FACT_TABLE),
        )
    return warehouse


def store_tables(
    warehouse: Warehouse,
    get_table: Callable[[str], DataFrame],
    table_names: Collection[str],
) -> None:
    """Replace star tables in a single load. All are written before any is published, with the fact table last."""
    metadata = {LOAD_ID: uuid4().hex}

    def write_draft(table: str) -> Callable[[], None]:
        if table != FACT_TABLE:
            return warehouse.draft(table, get_table(table), notes=metadata)
        facts = with_order_year(get_table(FACT_TABLE))
        return warehouse.draft(
            FACT_TABLE,
            facts.sortWithinPartitions(FACT_PARTITION, "date_key"),
            FACT_PARTITION,
            metadata,
        )

    ordered_tables = [table for table in STAR_SCHEMAS if table in table_names]
    for publish in run_for_each(warehouse.spark, ordered_tables, write_draft).values():
        publish()


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *ORDER_ATTRIBUTES)


def _stage_clean_table(rows: DataFrame, table: str) -> DataFrame:
    return (
        add_surrogate_key(rows, table)
        if table in _SURROGATE_KEYS
        else stage(rows.drop(*_EXCLUDED_COLUMNS), table)
    )
