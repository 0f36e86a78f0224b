"""Return counts and refunds per category over sliding date windows."""

from pyspark.sql import DataFrame

from starloom.functions.dates import parse_date
from starloom.functions.numbers import MONEY_TYPE
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.sources.changelog import UpsertTable, to_signed_rows
from starloom.sources.warehouse import Warehouse
from starloom.streaming.totals import RunningTotals

TOTALS = RunningTotals(
    "return_windows",
    ("window_start", "window_end", "category"),
    "return_count",
    {"refunds": MONEY_TYPE},
)


class ReturnWindows:
    """Aggregates returns over windows that slide by one day, using the first row with a valid date per `return_id`."""

    def __init__(
        self, warehouse: Warehouse, products: DataFrame, days: int = 7
    ) -> None:
        self._warehouse = warehouse
        self._categories = products.select("product_id", "category")
        self._days = days
        self._returns = UpsertTable(
            warehouse, "counted_returns", "return_id", highest_wins=False
        )

    def apply_batch(self, raw_returns: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of returns and apply the resulting deltas to the window totals.

        Each return is stored with its category, so a retraction updates the same windows it was added to.
        """
        returns = project(
            skew_aware_join(raw_returns, self._categories, "product_id"),
            "row_no",
            "return_id",
            return_date=parse_date("return_date"),
            category="coalesce(category, 'Unknown')",
            refund="greatest(refund_amount, 0BD)",
        )
        changes = to_signed_rows(
            self._returns.merge(batch_id, returns.filter("return_date IS NOT NULL"))
        )
        daily_deltas = aggregate(
            changes,
            ["return_date", "category"],
            return_count="sum(sign)",
            refunds="sum(sign * refund)",
        )
        windows = with_columns(
            daily_deltas,
            window_start=f"explode(sequence(date_sub(return_date, {self._days - 1}), return_date))",
        )
        windows = with_columns(
            windows, window_end=f"date_add(window_start, {self._days})"
        )
        TOTALS.add(self._warehouse, batch_id, windows.drop("return_date"))

    def windows(self) -> DataFrame:
        """Read the count and refunds for each window and category that has returns. `window_end` is exclusive."""
        return self._warehouse[TOTALS.table]
