"""Rebuild the persisted data marts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.concurrency import run_for_each
from starloom.functions.numbers import round_money
from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, union_all
from starloom.sources.scratch import staging_area
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A data mart's build function and the optional column summed as its reconciliation control total."""

    build: Callable[[], DataFrame]
    control_column: str | None = None


def rebuild_marts(warehouse: Warehouse, marts: Mapping[str, Mart]) -> DataFrame:
    """Overwrite each mart and return the `row_count` and `control_total` of the persisted tables."""

    def rebuild_mart(table: str) -> DataFrame:
        mart = marts[table]
        stored_df = warehouse.replace(table, mart.build())
        total_expr = (
            f"coalesce(sum({mart.control_column}), 0)"
            if mart.control_column
            else "NULL"
        )
        return aggregate(
            stored_df,
            table_name=literal(table),
            row_count="count(*)",
            control_total=round_money(total_expr),
        )

    with staging_area(warehouse.spark):
        return union_all(run_for_each(warehouse.spark, marts, rebuild_mart).values())
