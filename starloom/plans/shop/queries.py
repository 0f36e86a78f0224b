"""Entry points for shop jobs and reports. Each takes a Spark session and a directory of raw Parquet tables.

Jobs that write output accept `work_dir` and default to the shared scratch directory.
Given a `work_dir`, reports and checks read the star schema stored there, building it only if it is
missing. Without one, reports are computed directly from the raw tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import detect_date_format, parse_date
from starloom.functions.sql import literal
from starloom.operators import places
from starloom.operators.frames import with_columns, project
from starloom.plans.policy import HISTORY_CUTOVER, HOME_CITY
from starloom.plans.shop import (
    cleaning,
    dimensions,
    history,
    issues,
    loyalty,
    marts,
    reports,
)
from starloom.plans.shop.backlog import build_delivery_backlog
from starloom.plans.shop.baskets import mine_association_rules
from starloom.plans.shop.cleaning import CleanShopTables
from starloom.plans.shop.incremental import IncrementalStar
from starloom.plans.shop.lines import IS_SOLD, with_segment
from starloom.plans.shop.measures import LINE_COLUMNS
from starloom.plans.shop.sales import FeedSales, Sales, WarehouseSales
from starloom.plans.shop.schema import FACT_TABLE, ISSUES_TABLE, STAR_SCHEMAS
from starloom.plans.shop.source_load import load_source_tables
from starloom.plans.shop.star import load_star, add_surrogate_key
from starloom.sources.feed import Feed
from starloom.sources.scratch import staging_area
from starloom.sources.warehouse import Warehouse


def _clean(spark: SparkSession, data_dir: str) -> CleanShopTables:
    return CleanShopTables(Feed.from_parquet(spark, data_dir))


def _load_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Warehouse:
    return load_star(
        Feed.from_parquet(spark, data_dir), Warehouse.under(spark, work_dir)
    )


def _get_or_load_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None, with_issues: bool = False
) -> Warehouse:
    warehouse = Warehouse.under(spark, work_dir)
    if FACT_TABLE not in warehouse:
        return load_star(Feed.from_parquet(spark, data_dir), warehouse, with_issues)
    if with_issues and ISSUES_TABLE not in warehouse:
        shop_issue_log(spark, data_dir, work_dir)
    return warehouse


def _sales(spark: SparkSession, data_dir: str, work_dir: str | None) -> Sales:
    if work_dir:
        return WarehouseSales(_get_or_load_warehouse(spark, data_dir, work_dir))
    return FeedSales(Feed.from_parquet(spark, data_dir))


def _build_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return issues.build_issue_log(
        CleanShopTables(Feed.from_parquet(spark, data_dir), issues.stage_for_log)
    )


def shop_source_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the feed into typed tables, skipping rows that violate key constraints, and return the row counts."""
    return load_source_tables(
        Feed.from_parquet(spark, data_dir), Warehouse.under(spark, work_dir)
    )


def shop_marts_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema, rebuild the marts from it, and return their row counts and totals."""
    return marts.refresh_marts(_load_warehouse(spark, data_dir, work_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order date and return it with the number of its detected format."""
    orders = with_columns(
        Feed.from_parquet(spark, data_dir)["shop_orders"],
        parsed_date=parse_date("order_date"),
    )
    return project(
        orders,
        "row_no",
        "parsed_date",
        form_no=f"IF(parsed_date IS NULL, NULL, {detect_date_format('order_date')})",
    )


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the city and region of each raw delivery."""
    feed = Feed.from_parquet(spark, data_dir)
    destinations = project(
        feed["shop_deliveries"],
        "row_no",
        city="delivery_city",
        region="delivery_region",
    )
    return places.standardize_locations(destinations, feed["ref_regions"])


def shop_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with unique emails and standardized location, gender and age group."""
    return _clean(spark, data_dir)["shop_customers"].select(*cleaning.CUSTOMER_COLUMNS)


def shop_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated products, with defaults for missing text and the category median for invalid prices."""
    return _clean(spark, data_dir)["shop_products"].select(*cleaning.PRODUCT_COLUMNS)


def shop_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each order, with a normalized status."""
    return _clean(spark, data_dir)["shop_orders"].select(*cleaning.ORDER_COLUMNS)


def shop_clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each order line, with invalid discounts corrected."""
    return _clean(spark, data_dir)["shop_order_items"].select(*cleaning.ITEM_COLUMNS)


def shop_clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment for each cleaned order, with normalized method, status and amount."""
    return _clean(spark, data_dir)["shop_payments"].select(*cleaning.PAYMENT_COLUMNS)


def shop_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery for each cleaned order, with corrected dates and the delivery delay."""
    return _clean(spark, data_dir)["shop_deliveries"].select(*cleaning.DELIVERY_COLUMNS)


def shop_clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest valid return for each order and product."""
    return cleaning.get_latest_returns(_clean(spark, data_dir)["shop_returns"]).select(
        *cleaning.RETURN_COLUMNS
    )


def shop_issue_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every removal and correction made during cleaning to the `quality_issues` table."""
    with staging_area(spark):
        return Warehouse.under(spark, work_dir).replace(
            ISSUES_TABLE, _build_issue_log(spark, data_dir)
        )


def shop_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by table, type and action, with subtotals."""
    return issues.summarize_issues(_build_issue_log(spark, data_dir))


def shop_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys and revenue segments."""
    clean_tables = _clean(spark, data_dir)
    customers = with_segment(
        clean_tables["shop_customers"].select(*cleaning.CUSTOMER_COLUMNS),
        clean_tables["shop_order_items"],
    )
    return dimensions.dim_customer(add_surrogate_key(customers, "shop_customers"))


def shop_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with surrogate keys."""
    products = cleaning.standardize_products(
        Feed.from_parquet(spark, data_dir)["shop_products"]
    )
    return dimensions.dim_product(add_surrogate_key(products, "shop_products"))


def shop_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the date range of the cleaned orders."""
    return dimensions.dim_date(_clean(spark, data_dir)["shop_orders"])


def shop_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from customer and delivery locations."""
    clean_tables = _clean(spark, data_dir)
    return dimensions.dim_region(
        clean_tables["shop_customers"], clean_tables["shop_deliveries"]
    )


def shop_dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment dimension from the methods and statuses in use."""
    return dimensions.dim_payment(_clean(spark, data_dir)["shop_payments"])


def shop_dim_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery dimension from the statuses, carriers and locations in use."""
    return dimensions.dim_delivery(_clean(spark, data_dir)["shop_deliveries"])


def shop_dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier dimension, listing the regions each carrier serves."""
    return dimensions.dim_carrier(_clean(spark, data_dir)["shop_deliveries"])


def shop_fact_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema and return `fact_sales`, the order-line fact table with allocated payments and returns."""
    return _load_warehouse(spark, data_dir, work_dir)[FACT_TABLE].select(
        *STAR_SCHEMAS[FACT_TABLE]
    )


def shop_sales_wide(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return all order lines denormalized with their dimension attributes."""
    return _sales(spark, data_dir, work_dir).rows(*LINE_COLUMNS)


def shop_mart_monthly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly revenue, buyers, volume and average order value by delivery region and category."""
    return marts.build_monthly_mart(_sales(spark, data_dir, work_dir))


def shop_mart_top_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank products by revenue within each quarter, delivery city and category."""
    return marts.build_top_products_mart(_sales(spark, data_dir, work_dir))


def shop_mart_carriers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly delays and late deliveries by carrier and delivery region."""
    return marts.build_carrier_mart(_sales(spark, data_dir, work_dir))


def shop_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return reports.kpis(_sales(spark, data_dir, work_dir))


def shop_measure_explorer(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "revenue",
        "order_count",
        "basket",
        "return_pct",
        "avg_delay_days",
    ),
    by: Sequence[str] = ("quarter_label", "region", "category", "payment_method"),
    where: str = IS_SOLD,
    work_dir: str | None = None,
) -> DataFrame:
    """Aggregate the named measures with the given dimensions and filter, recomputing rates and averages at that grain."""
    return _sales(spark, data_dir, work_dir).summarize(measures, by, where)


def shop_top_customers_latest_quarter(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the top ten customers living in `city` by revenue in the latest quarter."""
    return reports.top_customers_latest_quarter(_sales(spark, data_dir, work_dir), city)


def shop_top_customers(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the top ten customers by revenue, grouped by name and home city, overall and in `city`."""
    return reports.top_customers(_sales(spark, data_dir, work_dir), city)


def shop_revenue_leaders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top eight delivery regions, ten delivery cities and ten customer names by revenue."""
    return reports.revenue_leaders(_sales(spark, data_dir, work_dir))


def shop_top_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten best-selling and the ten most returned products."""
    return reports.top_products(_sales(spark, data_dir, work_dir))


def shop_top_product_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten best-selling and the ten most returned products, grouped by name and category."""
    return reports.top_products(_sales(spark, data_dir, work_dir), merge_namesakes=True)


def shop_top_products_per_quarter(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each quarter's top ten products by revenue for orders delivered to `city`."""
    return reports.top_products_per_quarter(_sales(spark, data_dir, work_dir), city)


def shop_recent_top_products(
    spark: SparkSession,
    data_dir: str,
    city: str = HOME_CITY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the top ten products in the city's latest quarter, padded from earlier quarters if needed."""
    return reports.recent_top_products(_sales(spark, data_dir, work_dir), city)


def shop_region_month_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly revenue by delivery region over the full history."""
    return reports.region_month_revenue(_sales(spark, data_dir, work_dir))


def shop_region_month_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue, rank and growth by delivery region over the last twelve months."""
    return reports.region_month_growth(_sales(spark, data_dir, work_dir))


def shop_basket_by_segment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute average order value per customer segment, overall and by delivery region."""
    return reports.basket_by_segment(_sales(spark, data_dir, work_dir))


def shop_return_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the return rate and alert level for each category."""
    return reports.return_alerts(_sales(spark, data_dir, work_dir))


def shop_ramadan_categories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank categories by revenue during Ramadan."""
    return reports.ramadan_categories(_sales(spark, data_dir, work_dir))


def shop_ramadan_food_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index daily food revenue during Ramadan against a non-Ramadan baseline of 100."""
    return reports.ramadan_index(_sales(spark, data_dir, work_dir))


def shop_customer_base(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count customers by home region and segment."""
    return reports.customer_base(_sales(spark, data_dir, work_dir))


def shop_customer_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutover: date = HISTORY_CUTOVER,
) -> DataFrame:
    """Build the SCD Type 2 customer location history: load rows landed before `cutover`, then merge the rest."""
    feed = Feed.from_parquet(spark, data_dir)
    warehouse = Warehouse.under(spark, work_dir)
    for batch_filter in (
        f"landed_at < {literal(cutover)}",
        f"landed_at >= {literal(cutover)}",
    ):
        updates = history.build_customer_updates(
            feed["shop_customers"].filter(batch_filter), feed["ref_regions"]
        )
        history.CUSTOMER_HISTORY.merge(warehouse, updates)
    return history.CUSTOMER_HISTORY.read(warehouse)


def shop_segment_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each customer's segment history from their rolling twelve-month revenue."""
    return history.build_segment_history(_sales(spark, data_dir, work_dir))


def shop_segment_at_purchase(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the customer's segment as of each purchase."""
    return history.get_segment_at_purchase(_sales(spark, data_dir, work_dir))


def shop_cohort_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase-month cohort."""
    return loyalty.compute_cohort_retention(_sales(spark, data_dir, work_dir))


def shop_customer_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count customers and buyers for each combination of location, period and category filters."""
    return loyalty.compute_customer_reach(_sales(spark, data_dir, work_dir))


def shop_delivery_backlog(
    spark: SparkSession,
    data_dir: str,
    until: date = date(2026, 5, 26),
    overdue_days: int = 7,
) -> DataFrame:
    """Count open and overdue orders per day, by carrier and delivery region."""
    clean_tables = _clean(spark, data_dir)
    return build_delivery_backlog(
        clean_tables["shop_orders"],
        clean_tables["shop_deliveries"],
        until,
        overdue_days,
    )


def shop_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5, work_dir: str | None = None
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    return mine_association_rules(_sales(spark, data_dir, work_dir), min_orders)


def shop_star_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    backfill_until: date = date(2026, 4, 1),
) -> DataFrame:
    """Backfill the star schema, apply monthly incremental loads with stable keys, and return a summary per batch."""
    star = IncrementalStar(Warehouse.under(spark, work_dir))
    return star.catch_up(Feed.from_parquet(spark, data_dir), backfill_until)
