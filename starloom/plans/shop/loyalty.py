"""Cohort retention and customer reach metrics."""

from pyspark.sql import DataFrame

from starloom.functions.dates import is_weekend, month_label, quarter_label
from starloom.functions.numbers import to_total_amount, percent, ratio
from starloom.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    project,
    union_all,
)
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.sources.scratch import stage


def compute_cohort_retention(sales: Sales) -> DataFrame:
    """Compute monthly active customers, reactivations and revenue for each first-purchase-month cohort."""
    customer_months = with_columns(
        sales.summarize(["revenue"], ["customer_id", "month_start"], IS_SOLD),
        cohort="min(month_start) OVER (PARTITION BY customer_id)",
        pause="months_between(month_start, lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start))",
    )
    agg_exprs = {
        "active": "count(*)",
        "won_back": "count_if(pause > 1)",
        "spent": "sum(revenue)",
    }
    activity = stage(
        aggregate(customer_months, ["cohort", "month_start"], **agg_exprs), "cohorts"
    )
    cohorts = with_columns(activity, last="max(month_start) OVER ()").filter(
        "month_start = cohort"
    )
    month_offsets = "explode(sequence(0, int(months_between(last, cohort))))"
    month_spine = project(
        cohorts, "cohort", cohort_size="active", month_no=month_offsets
    )
    filled = with_columns(month_spine, month_start="add_months(cohort, month_no)").join(
        activity, ["cohort", "month_start"], "left"
    )
    filled = with_columns(
        filled, so_far="sum(spent) OVER (PARTITION BY cohort ORDER BY month_no)"
    )
    return project(
        filled,
        cohort_month=month_label("cohort"),
        month_no="month_no",
        cohort_size="cohort_size",
        active_customers="coalesce(active, 0)",
        won_back="coalesce(won_back, 0)",
        retention_pct=percent("coalesce(active, 0)", "cohort_size"),
        revenue=to_total_amount("spent"),
        value_per_customer=to_total_amount(ratio("so_far", "cohort_size")),
    )


def compute_customer_reach(sales: Sales) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue for each combination of home location, period and category.

    An empty string means no filter. Lines are aggregated per order and then per customer to avoid distinct counts.
    """
    order_keys = ["customer_id", "order_id", "order_date"]
    filter_cols = ["period_label", "category"]
    lines = with_columns(
        sales.rows(*order_keys, "category", "total_amount"),
        category="explode(array('', category))",
    )
    orders = aggregate(lines, [*order_keys, "category"], spent="sum(total_amount)")
    periods = f"array('', {quarter_label('order_date')}, IF({is_weekend('order_date')}, 'weekend', 'weekday'))"
    orders = with_columns(orders, period_label=f"explode({periods})")
    buyers = aggregate(
        orders, ["customer_id", *filter_cols], orders="count(*)", spent="sum(spent)"
    )
    customers = sales.customers("region", "city")
    all_customers = with_columns(
        customers, period_label="''", category="''", residents="1"
    )
    location_levels = [
        {"region": "''", "city": "''"},
        {"region": "region", "city": "''"},
        {"region": "region", "city": "city"},
    ]
    combined = union_all([buyers.join(customers, "customer_id"), all_customers])
    totals = aggregate(
        explode_variants(
            combined, location_levels, [*filter_cols, "orders", "spent", "residents"]
        ),
        ["region", "city", *filter_cols],
        residents="count(residents)",
        buyer_count="count(orders)",
        order_count="coalesce(sum(orders), 0)",
        revenue=to_total_amount("sum(spent)"),
    )
    return project(
        with_columns(
            totals, customer_count="max(residents) OVER (PARTITION BY region, city)"
        ),
        *("region", "city", *filter_cols, "customer_count", "buyer_count"),
        buyer_pct=percent("buyer_count", "customer_count"),
        order_count="order_count",
        revenue="revenue",
        basket=f"IF(order_count = 0, NULL, {to_total_amount(ratio('revenue', 'order_count'))})",
    )
