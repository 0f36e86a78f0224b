"""Split a growing feed into batches by arrival time: a backfill followed by one batch per month."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.dates import month_label
from starloom.functions.sql import literal, is_in
from starloom.operators.frames import aggregate, project

BACKFILL = "backfill"


def batch_name_expr(backfill_until: date) -> str:
    """Return a SQL expression for a row's batch name: `BACKFILL` or its arrival month, such as '2026-04'."""
    return f"IF(landed_at < {literal(backfill_until)}, '{BACKFILL}', {month_label('date(landed_at)')})"


def sort_batch_names(batch_names: Iterable[str]) -> list[str]:
    """Return `BACKFILL`, even if absent from the input, followed by the distinct months in order."""
    return [BACKFILL, *sorted(set(batch_names) - {BACKFILL})]


def count_rows_per_batch(raw_df: DataFrame, backfill_until: date) -> dict[str, int]:
    """Return row counts for the backfill and each later non-empty month, in batch order."""
    row_counts = dict(
        aggregate(
            project(raw_df, name=batch_name_expr(backfill_until)),
            ["name"],
            size="count(*)",
        ).collect()
    )
    return {name: row_counts.get(name, 0) for name in sort_batch_names(row_counts)}


def batch_predicate(batch_names: Sequence[str], backfill_until: date) -> str:
    """Return a SQL predicate for `batch_names`, which must be in order. Its lower bound lets the scan skip earlier files."""
    lower_bound = (
        f"landed_at >= TIMESTAMP_NTZ '{batch_names[0]}-01'"
        if batch_names and batch_names[0] != BACKFILL
        else "true"
    )
    return f"{lower_bound} AND {is_in(batch_name_expr(backfill_until), batch_names)}"
