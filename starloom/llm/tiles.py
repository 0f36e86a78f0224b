"""Partition the pairwise comparisons within a skewed group into a grid of bounded-size tiles."""

from pyspark.sql import DataFrame

from starloom.operators.frames import project

TILE_KEYS = ["tile_row", "tile_column"]


def replicate_along_rows(
    df: DataFrame, key_exprs: str, n_rows: str, n_columns: str
) -> DataFrame:
    """Hash each record to one row of its group's grid and replicate it to every tile in that row.

    It then shares exactly one tile with each record of the group from `replicate_along_columns`.
    `key_exprs` is a comma-separated list of SQL expressions that identify a record; `n_rows` and
    `n_columns` are SQL expressions for the grid dimensions.
    """
    return project(
        df,
        "*",
        tile_row=_hash_bucket(key_exprs, n_rows),
        tile_column=_explode_buckets(n_columns),
    )


def replicate_along_columns(
    df: DataFrame, key_exprs: str, n_rows: str, n_columns: str
) -> DataFrame:
    """Hash each record to one column of its group's grid and replicate it to every tile in that column."""
    return project(
        df,
        "*",
        tile_row=_explode_buckets(n_rows),
        tile_column=_hash_bucket(key_exprs, n_columns),
    )


def _hash_bucket(key_exprs: str, n_buckets: str) -> str:
    return f"pmod(xxhash64({key_exprs}), {n_buckets})"


def _explode_buckets(n_buckets: str) -> str:
    return f"explode(sequence(0L, {n_buckets} - 1))"
