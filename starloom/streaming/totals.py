"""Persisted totals, updated incrementally from a stream of additions and retractions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunningTotals:
    """A table of sums grouped by the `by` columns, small enough to overwrite on every batch.

    `count` names the row count column, and `sums` maps the other aggregate columns to their SQL types.
    """

    table: str
    by: tuple[str, ...]
    count: str
    sums: Mapping[str, str]

    def add(self, warehouse: Warehouse, batch_id: int, deltas: DataFrame) -> None:
        """Add signed deltas unless the batch was already applied. Groups whose count reaches 0 are dropped."""
        last_batch_id = warehouse.notes(self.table).get("batch")
        if last_batch_id is not None:
            if batch_id <= last_batch_id:
                return
            deltas = deltas.unionByName(warehouse[self.table])
        sum_exprs = {
            name: f"CAST(sum({name}) AS {sql_type})"
            for name, sql_type in {self.count: "BIGINT", **self.sums}.items()
        }
        totals = aggregate(deltas, self.by, **sum_exprs).filter(f"{self.count} != 0")
        warehouse.replace(self.table, totals, notes={"batch": batch_id})
