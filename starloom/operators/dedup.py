"""Deduplication by key.

Spark plans `row_number() = 1` as a group limit on both sides of the shuffle: each task first
reduces its partition to one row per key, so a hot key with billions of rows costs no more than any
other. With string columns this is about twice as fast as `min_by`. Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the first row per key by the `order` columns, which must break all ties. Nulls sort last."""
    return _first_row_per_key(
        rows, keys, [f"{column} ASC NULLS LAST" for column in order]
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the last row per key by the `order` columns, which must break all ties. Nulls count as last."""
    return _first_row_per_key(
        rows, keys, [f"{column} DESC NULLS FIRST" for column in order]
    )


def _first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS place_in_key")
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )
