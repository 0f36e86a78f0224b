"""Enrich orders and order lines with payment, delivery, return and customer segment data."""

from pyspark.sql import DataFrame

from starloom.functions.labels import revenue_segment
from starloom.functions.numbers import prorate
from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, project, union_all
from starloom.operators.joins import (
    distinct_keys,
    skew_aware_join,
    join_with_match_flag,
)

# Predicate for sold lines. Returned orders are included because they were originally sales.
IS_SOLD = "order_status IN ('completed', 'returned')"

# Default dimension values for orders with no matching payment or delivery.
UNKNOWN_PAYMENT = {"payment_method": "Unknown", "payment_status": "unknown"}
UNKNOWN_DELIVERY = {
    "delivery_status": "unknown",
    "shipping_company": "Unknown",
    "delivery_city": "Unknown",
    "delivery_region": "Unknown",
}


def with_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join the payment method, status and amount (as `order_paid`) onto orders."""
    joined = orders.join(
        project(payments, "order_id", *UNKNOWN_PAYMENT, order_paid="amount_paid"),
        "order_id",
        "left",
    )
    return with_columns(
        joined,
        order_paid="coalesce(order_paid, 0BD)",
        **_coalesce_defaults(UNKNOWN_PAYMENT),
    )


def with_delivery(
    orders: DataFrame, deliveries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join the delivery status, carrier, location and `extra_cols` onto orders. `extra_cols` may be null."""
    joined = orders.join(
        deliveries.selectExpr("order_id", *UNKNOWN_DELIVERY, *extra_cols),
        "order_id",
        "left",
    )
    return with_columns(joined, **_coalesce_defaults(UNKNOWN_DELIVERY))


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Sum line amounts into an `order_total` per order.

    Joining this back to the lines replaces a window partitioned by order, which would send all
    lines of a bulk order to a single task.
    """
    return aggregate(lines, ["order_id"], order_total="sum(total_amount)")


def with_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `order_total` to orders, dropping orders that have no lines."""
    return orders.join(compute_order_totals(lines), "order_id")


def allocate_payment(lines: DataFrame) -> DataFrame:
    """Add `amount_paid` by prorating `order_paid` by each line's share of `order_total`.

    Each amount is rounded independently, and the rounding remainder is not redistributed.
    """
    prorated_amount = prorate("order_paid", "total_amount", "order_total")
    return with_columns(lines, amount_paid=f"CAST({prorated_amount} AS DECIMAL(12,2))")


def flag_returned(orders: DataFrame, raw_returns: DataFrame) -> DataFrame:
    """Add `has_return`, true for orders referenced by any return, so their lines can inherit the flag."""
    return join_with_match_flag(
        orders, distinct_keys(raw_returns, "order_id"), "order_id", "has_return"
    )


def attach_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `is_returned`, `refund_amount` and `return_reason` to staged lines. Only those with `has_return` are joined.

    To avoid double-counting refunds, each return is assigned to the first line matching its order and product.
    """
    join_keys = ["order_id", "product_id"]
    flagged = lines.filter("has_return")
    unflagged = lines.filter("has_return IS NULL")
    returns = returns.select(*join_keys, "refund_amount", "return_reason")
    candidates = skew_aware_join(
        flagged.select(*join_keys, "order_item_id"), returns, join_keys, "inner"
    )
    matched = aggregate(
        candidates, returns.columns, order_item_id="min(order_item_id)"
    ).drop(*join_keys)
    return with_columns(
        union_all([flagged.join(matched, "order_item_id", "left"), unflagged]),
        is_returned="int(return_reason IS NOT NULL)",
        refund_amount="coalesce(refund_amount, 0BD)",
    )


def with_segment(
    df: DataFrame, lines: DataFrame, amount_col: str = "total_amount"
) -> DataFrame:
    """Add `segment_client` based on each customer's total `amount_col` across all sold lines or orders."""
    spending = aggregate(
        lines.filter(IS_SOLD), ["customer_id"], spending=f"sum({amount_col})"
    )
    return with_columns(
        skew_aware_join(df, spending, "customer_id"),
        segment_client=revenue_segment("spending"),
    ).drop("spending")


def _coalesce_defaults(defaults: dict[str, str]) -> dict[str, str]:
    return {
        name: f"coalesce({name}, {literal(value)})" for name, value in defaults.items()
    }
