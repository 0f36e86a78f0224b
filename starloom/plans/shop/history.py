"""SCD Type 2 history of shop customers' locations and revenue segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.labels import revenue_segment
from starloom.functions.numbers import round_money
from starloom.functions.text import trim_or_default
from starloom.operators.frames import aggregate, with_columns, explode_variants, project
from starloom.operators.history import Scd2Table, build_scd2_versions, join_as_of
from starloom.operators.places import standardize_locations
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.sources.scratch import stage

# A location change creates a version (Type 2). A name change is a correction applied to all versions (Type 1).
CUSTOMER_HISTORY = Scd2Table(
    "customer_history", "customer_id", ("city", "region"), ("full_name",)
)

SEGMENT_LOOKBACK_MONTHS = 12


def build_customer_updates(
    raw_customers: DataFrame, city_lookup: DataFrame
) -> DataFrame:
    """Convert raw customers to `CUSTOMER_HISTORY` updates. Spelling variants of a known location are not changes."""
    updates = project(
        raw_customers,
        "customer_id",
        "city",
        "region",
        full_name=trim_or_default("full_name"),
        landed_on="date(landed_at)",
        sequence="row_no",
    )
    return standardize_locations(updates, city_lookup)


def build_segment_history(
    sales: Sales, lookback_months: int = SEGMENT_LOOKBACK_MONTHS
) -> DataFrame:
    """Build each buyer's SCD2 segment history, evaluated on the first of each month from trailing revenue."""
    monthly_revenue = sales.summarize(
        {"amount": "revenue"},
        {"customer_id": "customer_id", "day": "month_start"},
        IS_SOLD,
    )
    return _build_segment_versions(
        stage(monthly_revenue, "monthly_spending"), lookback_months
    )


def get_segment_at_purchase(
    sales: Sales, lookback_months: int = SEGMENT_LOOKBACK_MONTHS
) -> DataFrame:
    """Return each sold order with the customer's segment as of the order date and their stored lifetime segment."""
    orders = sales.summarize(
        {"order_total": "revenue"}, ["order_id", "customer_id", "order_date"], IS_SOLD
    )
    orders = stage(orders, "order_totals")
    history = _build_segment_versions(
        project(orders, "customer_id", day="order_date", amount="order_total"),
        lookback_months,
    )
    stored_segments = aggregate(
        orders, ["customer_id"], stored_segment=revenue_segment("sum(order_total)")
    )
    segmented_orders = join_as_of(
        orders,
        history.join(stored_segments, "customer_id"),
        "customer_id",
        "order_date",
    )
    return segmented_orders.selectExpr(
        *orders.columns,
        "version_no",
        "segment_client AS segment_at_purchase",
        "stored_segment",
    )


def _build_segment_versions(purchases: DataFrame, lookback_months: int) -> DataFrame:
    """Build SCD2 segment versions from purchases (`customer_id`, `day`, `amount`).

    The rolling sum changes only when a month with purchases enters or leaves the window. Segments are
    evaluated only then and in the purchase month itself, so other months generate no rows.
    """
    month_expr = "trunc(day, 'MONTH')"
    last_evaluation_date = aggregate(
        purchases, day=f"add_months(max({month_expr}), 1)"
    ).scalar()
    delta_exprs = [
        {"date_debut": month_expr, "change": "0 * amount"},
        {"date_debut": f"add_months({month_expr}, 1)", "change": "amount"},
        {
            "date_debut": f"add_months({month_expr}, {lookback_months + 1:d})",
            "change": "-amount",
        },
    ]
    revenue_deltas = explode_variants(purchases, delta_exprs, ["customer_id"]).filter(
        F.col("date_debut") <= last_evaluation_date
    )
    snapshots = with_columns(
        aggregate(revenue_deltas, ["customer_id", "date_debut"], change="sum(change)"),
        revenue_12m=round_money(
            "sum(change) OVER (PARTITION BY customer_id ORDER BY date_debut)"
        ),
    )
    snapshots = with_columns(snapshots, segment_client=revenue_segment("revenue_12m"))
    return build_scd2_versions(snapshots, "customer_id", ["segment_client"]).select(
        "customer_id",
        "version_no",
        "segment_client",
        "revenue_12m",
        "date_debut",
        "date_fin",
        "is_current",
    )
