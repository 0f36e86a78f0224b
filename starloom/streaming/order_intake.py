"""Streaming validation of shop orders: store accepted rows and quarantine the rest with a reason."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import round_money
from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.plans.shop.cleaning import ORDER_COLUMNS, prepare_orders
from starloom.plans.shop.rules import ORDER_RULES
from starloom.sources.changelog import UpsertTable
from starloom.sources.warehouse import Warehouse

_STORED_COLUMNS = ("row_no", *ORDER_COLUMNS, "landed_at")
_DUPLICATE_ISSUE = literal(ORDER_RULES.repeat)


class OrderIntake:
    """Applies the shop's order validation rules in `row_no` order rather than arrival order.

    A late-arriving valid row with a lower `row_no` replaces the accepted row, and all rows of that
    order with a higher `row_no` become duplicates. `customers` has one row per known `customer_id`.
    """

    def __init__(self, warehouse: Warehouse, customers: DataFrame) -> None:
        self._customers = customers
        self._accepted = UpsertTable(
            warehouse, "accepted_orders", "order_id", highest_wins=False
        )
        self._quarantine = UpsertTable(
            warehouse,
            "quarantined_orders",
            "row_no",
            "judged_in",
            sorted_by=["order_id"],
        )

    def apply_batch(self, raw_orders: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch of orders and re-evaluate the stored rows it affects."""
        orders = project(
            prepare_orders(raw_orders, self._customers),
            *_STORED_COLUMNS,
            reason=ORDER_RULES.first_defect,
        ).persist()
        try:
            changes = self._accepted.merge(
                batch_id, orders.filter("reason IS NULL").drop("reason")
            )
            self._quarantine.merge(
                batch_id,
                with_columns(
                    self._rejected(orders, changes), judged_in=f"{batch_id:d}L"
                ),
            )
        finally:
            orders.unpersist()

    def accepted(self) -> DataFrame:
        """Return the valid, deduplicated orders processed so far."""
        return self._accepted.read().select(*ORDER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, each with its `reason`."""
        return self._quarantine.read().drop("judged_in")

    def outcomes(self) -> DataFrame:
        """Return row counts and total amounts by arrival date and outcome."""
        orders = with_columns(self._accepted.read(), reason="'accepted'").unionByName(
            self.quarantined()
        )
        return aggregate(
            with_columns(orders, landed_on="date(landed_at)", outcome="reason"),
            ["landed_on", "outcome"],
            row_count="count(*)",
            amount=round_money("sum(source_total_amount)"),
        )

    def _rejected(self, orders: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the batch's rejected rows, plus stored rows that are now duplicates of newly accepted ones."""
        accepted_orders = self._accepted.read_matching(orders, "order_id")
        flagged = ORDER_RULES.judge(orders, accepted_orders, defect="reason").filter(
            "removal IS NOT NULL"
        )
        rejected = project(flagged, *_STORED_COLUMNS, reason="removal")
        superseded = changes.filter("replaced IS NOT NULL").select("replaced.*")
        if self._quarantine.last_batch() is not None:
            quarantined = self._quarantine.read_matching(changes, "order_id").filter(
                f"reason != {_DUPLICATE_ISSUE}"
            )
            joined = skew_aware_join(
                quarantined,
                project(changes, "order_id", accepted_row_no="row_no"),
                "order_id",
                "inner",
            )
            superseded = superseded.unionByName(
                joined.filter("row_no > accepted_row_no").select(*_STORED_COLUMNS)
            )
        return rejected.unionByName(with_columns(superseded, reason=_DUPLICATE_ISSUE))
