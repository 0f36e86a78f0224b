"""Match streaming orders to payments to identify orders that weren't paid on time."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.operators.frames import aggregate, with_columns, project, union_all
from starloom.operators.joins import build_key_filter, skew_aware_join
from starloom.plans.shop.cleaning import payment_status
from starloom.sources.changelog import UpsertTable
from starloom.sources.warehouse import Warehouse


def union_feeds(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union orders and payments into one stream so they share a checkpoint and micro-batches."""
    common_columns = ("row_no", "order_id", "landed_at")
    return union_all(
        [
            project(orders, *common_columns, is_order="true"),
            project(
                payments,
                *common_columns,
                "payment_status",
                "amount_paid",
                is_order="false",
            ),
        ]
    )


class PaymentMatcher:
    """Matches each order to the earliest successful payment that arrives within `hours` of its first row.

    Either side may arrive first, and an earlier row for an order shifts its matching window. All
    successful payments are therefore retained, and an order is rematched whenever a batch affects it.
    """

    def __init__(self, warehouse: Warehouse, hours: int = 168) -> None:
        self._hours = hours
        self._orders = UpsertTable(
            warehouse, "order_arrivals", "order_id", "landed_at", highest_wins=False
        )
        self._payments = UpsertTable(
            warehouse,
            "successful_payments",
            "row_no",
            "landed_at",
            sorted_by=["order_id"],
        )
        self._matches = UpsertTable(
            warehouse, "payment_matches", "order_id", "matched_in"
        )

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of `union_feeds` rows and update the matches of the affected orders."""
        events = events.filter("order_id IS NOT NULL")
        orders = events.filter("is_order").select("order_id", "landed_at")
        payments = with_columns(
            events.filter("NOT is_order"),
            payment_status=payment_status("payment_status"),
        )
        payments = payments.filter("payment_status = 'paid'").select(
            "row_no", "order_id", "landed_at", "amount_paid"
        )
        merge_tasks = {
            "orders": lambda: self._orders.merge(batch_id, orders),
            "payments": lambda: self._payments.merge(batch_id, payments),
        }
        changes = run_concurrently(events.sparkSession, merge_tasks).values()
        key_filter = build_key_filter(
            union_all(df.select("order_id") for df in changes), "order_id"
        )
        self._matches.merge(
            batch_id,
            with_columns(self._match(key_filter), matched_in=f"{batch_id:d}L"),
            among=key_filter,
        )

    def matches(self) -> DataFrame:
        """Return every order processed so far, with its payment and wait time in seconds if matched."""
        return self._matches.read().drop("matched_in")

    def _match(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        orders = project(
            self._orders.read_among(key_filter), "order_id", ordered_at="landed_at"
        )
        payments = self._payments.read_among(key_filter)
        candidates = with_columns(
            skew_aware_join(payments, orders, "order_id", "inner"),
            wait="landed_at - ordered_at",
        )
        within_window = candidates.filter(
            f"abs(wait) <= INTERVAL '{self._hours:d}' HOUR"
        )
        earliest_payments = aggregate(
            within_window,
            ["order_id"],
            payment="min(struct(wait, row_no, amount_paid))",
        )
        return project(
            orders.join(earliest_payments, "order_id", "left"),
            "order_id",
            ordered_on="date(ordered_at)",
            is_paid="payment IS NOT NULL",
            payment_row_no="payment.row_no",
            amount_paid="payment.amount_paid",
            wait_seconds="payment.wait DIV INTERVAL '1' SECOND",
        )
