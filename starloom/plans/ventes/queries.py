"""Entry points for order warehouse jobs and reports. Each takes a session and a directory of raw Parquet tables.

Jobs that write output accept `work_dir`, which defaults to the shared scratch directory.
Given a `work_dir`, reports and checks read the star schema stored there, loading it first only if
it is missing. Otherwise, reports are computed directly from the raw tables.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.numbers import parse_number, truncate_to_integer
from starloom.functions.sql import literal
from starloom.operators.frames import with_columns, project
from starloom.plans.policy import HISTORY_CUTOVER, HOME_CITY
from starloom.plans.ventes import (
    cleaning,
    dimensions,
    etl,
    files,
    history,
    incremental,
    marts,
    quality,
    reports,
)
from starloom.plans.ventes.export import export_dashboard
from starloom.plans.ventes.fact import FACT_COLUMNS
from starloom.plans.ventes.measures import HAS_REGION
from starloom.plans.ventes.orders import FeedOrders, Orders, WarehouseOrders
from starloom.plans.ventes.star import FACT, OrderStar
from starloom.sources.catalog import extract_catalog_entries, read_catalog
from starloom.sources.feed import RAW_ORDER_COLUMNS, Feed
from starloom.sources.scratch import scratch_path, staging_area
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _build_star(spark: SparkSession, data_dir: str) -> OrderStar:
    return OrderStar(Feed.from_parquet(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str, work_dir: str | None) -> Orders:
    if work_dir:
        return WarehouseOrders(_get_or_load_warehouse(spark, data_dir, work_dir))
    return FeedOrders(Feed.from_parquet(spark, data_dir))


def _load_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Warehouse:
    work_dir = work_dir or scratch_path(spark, "ventes")
    star = OrderStar(
        Feed.from_parquet(spark, data_dir), catalog_dir=f"{work_dir}/catalog"
    )
    with staging_area(spark):
        return star.load(Warehouse.under(spark, work_dir))


def _get_or_load_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Warehouse:
    warehouse = Warehouse.under(spark, work_dir)
    return (
        warehouse if FACT in warehouse else _load_warehouse(spark, data_dir, work_dir)
    )


def ventes_etl_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the feed to raw files, run the file-based ETL and return the read, cleaned and loaded row counts."""
    feed = Feed.from_parquet(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "ventes")
    files.write_files(feed, f"{work_dir}/raw")
    return etl.run(
        etl.extract(spark, f"{work_dir}/raw", feed["ref_livreurs"]), work_dir
    )


def ventes_read_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the order feed to CSV and read it back as strings, converting missing-value markers to null."""
    raw_dir = f"{work_dir or scratch_path(spark, 'ventes')}/raw"
    files.write_files(Feed.from_parquet(spark, data_dir), raw_dir, ["raw_commandes"])
    raw_orders = files.read_file(spark, raw_dir, "raw_commandes")
    logger.info("Read %d order rows from %s", raw_orders.count(), raw_dir)
    return cleaning.normalize_nulls(raw_orders, RAW_ORDER_COLUMNS)


def ventes_read_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse product entries from the JSON catalog exports, quarantining malformed documents."""
    documents = Feed.from_parquet(spark, data_dir)["raw_produits"].select(
        "row_no", "body"
    )
    return read_catalog(documents, work_dir and f"{work_dir}/catalog")


def ventes_marts_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema, rebuild the data marts and return their row counts and totals."""
    return marts.refresh_marts(_load_warehouse(spark, data_dir, work_dir))


def ventes_dashboard_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema, export the dashboard datasets to CSV and return the status of each export."""
    work_dir = work_dir or scratch_path(spark, "ventes")
    return export_dashboard(
        _load_warehouse(spark, data_dir, work_dir), f"{work_dir}/exports"
    )


def parse_lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity and price of each raw order row as numbers; unparseable values become null."""
    raw_orders = Feed.from_parquet(spark, data_dir)["raw_commandes"]
    parsed = project(
        raw_orders,
        "row_no",
        quantite=parse_number("quantite"),
        prix_unitaire=parse_number("prix_unitaire"),
    )
    return with_columns(
        parsed, whole_quantity=f"coalesce({truncate_to_integer('quantite')}, 0)"
    )


def ventes_clean_commandes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record per order, drop invalid records and standardize city and status."""
    feed = Feed.from_parquet(spark, data_dir)
    return cleaning.clean_orders(feed["raw_commandes"], feed["ref_regions"])


def ventes_clean_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest sign-up per email, validate the email, standardize sex and derive the age band."""
    return cleaning.clean_clients(Feed.from_parquet(spark, data_dir)["raw_clients"])


def ventes_clean_produits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog entries with standardized categories, imputed prices, default dates and active flags."""
    return cleaning.clean_products(_build_star(spark, data_dir)["entries"])


def ventes_dim_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with a daily count of cleaned orders."""
    orders = cleaning.clean_orders(
        Feed.from_parquet(spark, data_dir)["raw_commandes"], city_list=None
    )
    return dimensions.calendar_coverage(dimensions.build_calendar(spark), orders)


def ventes_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension with full names, regions and revenue segments."""
    feed = Feed.from_parquet(spark, data_dir)
    orders = cleaning.clean_orders(feed["raw_commandes"], city_list=None)
    return dimensions.dim_client(
        cleaning.clean_clients(feed["raw_clients"]), orders, feed["ref_regions"]
    )


def ventes_dim_produit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's latest catalog entry."""
    return _build_star(spark, data_dir)["dim_produit"]


def ventes_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the city reference table."""
    return _build_star(spark, data_dir)["dim_region"]


def ventes_dim_livreur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the courier dimension from the couriers referenced by orders, plus the unknown member."""
    feed = Feed.from_parquet(spark, data_dir)
    orders = cleaning.clean_orders(feed["raw_commandes"], city_list=None)
    return dimensions.enrich_couriers(
        dimensions.build_courier_keys(orders), feed["ref_livreurs"]
    )


def ventes_fact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema and return the `fait_ventes` fact table with dimension keys, amounts and delivery times."""
    return _load_warehouse(spark, data_dir, work_dir)[FACT].select(*FACT_COLUMNS)


def ventes_integrity_checks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count total rows, orphaned fact rows and invalid measures in the stored star schema."""
    return quality.run_integrity_checks(
        _get_or_load_warehouse(spark, data_dir, work_dir)
    )


def ventes_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constraint violations in the fact table and the client and product dimensions."""
    star = _build_star(spark, data_dir)
    return quality.audit_constraints(
        star.fact(), star["dim_client"], star["dim_produit"]
    )


def ventes_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule drops or modifies."""
    feed = Feed.from_parquet(spark, data_dir)
    orders = cleaning.get_latest_orders(feed["raw_commandes"])
    clients = cleaning.clean_clients(feed["raw_clients"])
    return quality.compute_rule_metrics(
        feed, orders, clients, extract_catalog_entries(feed["raw_produits"])
    )


def ventes_mart_monthly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly delivered revenue, active clients, volume and average basket by region and category."""
    return marts.monthly(_orders(spark, data_dir, work_dir))


def ventes_mart_top_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank products by delivered revenue within each quarter and category."""
    return marts.build_top_products_mart(_orders(spark, data_dir, work_dir))


def ventes_mart_couriers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute monthly delivery time and late-delivery metrics per courier."""
    return marts.build_courier_mart(_orders(spark, data_dir, work_dir))


def ventes_mart_rollups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up the monthly mart to the coarser grains used by the dashboard."""
    return reports.build_mart_rollups(ventes_mart_monthly(spark, data_dir, work_dir))


def ventes_region_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each region's monthly growth in delivered revenue relative to its previous month with sales."""
    return reports.compute_region_growth(ventes_mart_monthly(spark, data_dir, work_dir))


def ventes_ramadan_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute an index of average food revenue during versus outside Ramadan, per month and per mart row."""
    return reports.compute_ramadan_index(_orders(spark, data_dir, work_dir))


def ventes_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return revenue, order and client counts, average basket, return rate and delivery time in one row."""
    return reports.kpis(_orders(spark, data_dir, work_dir))


def ventes_revenue_by_city(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute delivered revenue, order and client counts, average basket and revenue share per delivery city."""
    return reports.revenue_by_city(_orders(spark, data_dir, work_dir))


def ventes_top_products_city(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    k: int = 20,
    by_quantity: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the top `k` products in `city` by delivered revenue, or by quantity if `by_quantity` is set."""
    return reports.top_products_in_city(
        _orders(spark, data_dir, work_dir), city, k, by_quantity
    )


def ventes_percentile_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Segment clients into Gold, Silver and Bronze by revenue percentile and summarize each segment."""
    return reports.percentile_segments(_orders(spark, data_dir, work_dir))


def ventes_return_rate_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the order return rate per category, with an alert badge."""
    return reports.return_rates(_orders(spark, data_dir, work_dir))


def ventes_return_rate_category_region(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the order return rate per category and region, with an alert badge."""
    return reports.return_rates(
        _orders(spark, data_dir, work_dir), ["categorie", "region_admin"], HAS_REGION
    )


def ventes_ramadan_food(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly food revenue and volume, split by Ramadan and non-Ramadan days."""
    return reports.ramadan_months(_orders(spark, data_dir, work_dir))


def ventes_courier_scorecard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize deliveries, late deliveries and returns per courier, ranked by average delivery time."""
    return reports.courier_scorecard(_orders(spark, data_dir, work_dir))


def ventes_segment_basket(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the average basket and revenue share per stored client segment."""
    return reports.compute_avg_basket_by_segment(_orders(spark, data_dir, work_dir))


def ventes_segment_region_basket(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the average basket and revenue share per stored client segment and region."""
    return reports.compute_avg_basket_by_segment(
        _orders(spark, data_dir, work_dir),
        ["segment_client", "region_admin"],
        HAS_REGION,
    )


def ventes_product_month_segment(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2024, 2025),
    work_dir: str | None = None,
) -> DataFrame:
    """Aggregate quantity and revenue by product, month and client segment."""
    return reports.aggregate_by_product_month_segment(
        _orders(spark, data_dir, work_dir), years
    )


def ventes_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    backfill_until: date = date(2026, 3, 1),
) -> DataFrame:
    """Upsert the order feed into the cleaned orders table in monthly batches and return per-batch metrics."""
    orders = incremental.IncrementalOrders(Warehouse.under(spark, work_dir))
    return incremental.upsert_by_month(
        Feed.from_parquet(spark, data_dir)["raw_commandes"], orders, backfill_until
    )


def ventes_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = date(2026, 5, 1),
) -> DataFrame:
    """Materialize the monthly mart as of `cutover`, apply unprocessed order rows and return the restatements."""
    mart = incremental.IncrementalMart(
        Feed.from_parquet(spark, data_dir), Warehouse.under(spark, work_dir)
    )
    return mart.catch_up(cutover)


def ventes_product_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = HISTORY_CUTOVER,
) -> DataFrame:
    """Load SCD Type 2 product history (category, supplier, status) up to `cutover`, then merge the remaining updates."""
    documents = Feed.from_parquet(spark, data_dir)["raw_produits"]
    warehouse = Warehouse.under(spark, work_dir)
    for batch_filter in (
        f"landed_at < {literal(cutover)}",
        f"landed_at >= {literal(cutover)}",
    ):
        history.PRODUCT_HISTORY.merge(
            warehouse, history.build_product_updates(documents.filter(batch_filter))
        )
    return history.PRODUCT_HISTORY.read(warehouse)


def ventes_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered revenue by product category at the time of sale and by current category."""
    feed = Feed.from_parquet(spark, data_dir)
    versions = history.PRODUCT_HISTORY.build(
        history.build_product_updates(feed["raw_produits"])
    )
    return history.revenue_by_historical_category(FeedOrders(feed), versions)


def ventes_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clients, buyers, revenue, average basket and return rate by age band, sex, channel and location."""
    feed = Feed.from_parquet(spark, data_dir)
    clients = dimensions.build_client_profiles(
        cleaning.clean_clients(feed["raw_clients"]), feed["ref_regions"]
    )
    return reports.build_client_profile_report(FeedOrders(feed), clients)
