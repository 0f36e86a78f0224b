"""Daily snapshots of the delivery backlog, covering the undelivered orders that average delay metrics miss."""

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns
from starloom.plans.shop.lines import with_delivery


def build_delivery_backlog(
    orders: DataFrame, deliveries: DataFrame, end_date: date, overdue_days: int
) -> DataFrame:
    """Count cleaned orders placed, delivered, open and overdue per day, carrier and region through `end_date`.

    Orders with the same dates are pre-aggregated before being exploded into daily rows, so the explode
    scales with the date range rather than the order count.
    """
    route_columns = ["shipping_company", "delivery_region"]
    eligible_orders = with_delivery(orders, deliveries, "delivered_date").filter(
        "order_status NOT IN ('cancelled', 'failed') AND delivery_status != 'failed'"
        f" AND order_date <= {literal(end_date)}"
    )
    order_counts = aggregate(
        eligible_orders,
        [*route_columns, "order_date", "delivered_date"],
        orders="count(*)",
    )
    counts_by_age = with_columns(
        order_counts,
        age=f"explode(sequence(0, datediff(least(delivered_date, {literal(end_date)}), order_date)))",
    )
    daily_counts = with_columns(
        counts_by_age,
        snapshot_date="order_date + age",
        is_open="NOT (order_date + age <=> delivered_date)",
    )
    return aggregate(
        daily_counts,
        ["snapshot_date", *route_columns],
        placed="sum(IF(age = 0, orders, 0))",
        delivered="sum(IF(is_open, 0, orders))",
        open_orders="sum(IF(is_open, orders, 0))",
        overdue_orders=f"sum(IF(is_open AND age >= {overdue_days:d}, orders, 0))",
        oldest_days="max(IF(is_open, age, NULL))",
    )
