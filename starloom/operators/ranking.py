"""Ranks, exact percentiles and top-k lists that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage

# Number of consecutive values of a decimal or integer column in each band.
VALUES_PER_BAND = 1_000_000


def _over(partition_by: Sequence[str], order_clause: str = "") -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause})"
        if partition_by
        else f"OVER ({order_clause})"
    )


def cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute cumulative counts for a decimal or integer column, with one row per group and non-null value.

    Within each group, `ties` counts rows with that value, `below` counts rows with a lower value and
    `total` counts all rows with a non-null value. Grouping columns must not be null.

    Rows are aggregated by value before sorting. The running total is then computed in two steps,
    within each band and across band totals, so a task sorts at most `VALUES_PER_BAND` values of a
    group, or one row per band.
    """
    scale = getattr(df.schema[value_column].dataType, "scale", 0)
    band_width = literal(Decimal(VALUES_PER_BAND).scaleb(-scale))
    histogram = aggregate(
        df.filter(f"{value_column} IS NOT NULL"),
        [*group_by, value_column],
        ties="count(*)",
    )
    histogram = with_columns(histogram, band=f"{value_column} DIV {band_width}")
    band_keys = [*group_by, "band"]
    band_offsets = project(
        aggregate(histogram, band_keys, size="sum(ties)"),
        *band_keys,
        below_band=f"sum(size) {_over(group_by, 'ORDER BY band')} - size",
        total=f"sum(size) {_over(group_by)}",
    )
    below_expr = (
        f"below_band + sum(ties) {_over(band_keys, f'ORDER BY {value_column}')} - ties"
    )
    return project(
        histogram.join(band_offsets, band_keys),
        *group_by,
        value_column,
        "ties",
        "total",
        below=below_expr,
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Decimal],
) -> DataFrame:
    """Compute the named percentiles per group, using linear interpolation and exact decimal arithmetic."""

    def percentile_expr(quantile: Decimal) -> str:
        position = f"({literal(quantile)} * (total - 1))"
        lower = f"max(IF(below <= floor({position}), {value_column}, NULL))"
        upper = f"max(IF(below <= ceil({position}), {value_column}, NULL))"
        return (
            f"{lower} + CAST(max({position} % 1) AS DECIMAL(8,8)) * ({upper} - {lower})"
        )

    percentiles = {
        name: percentile_expr(quantile) for name, quantile in quantiles.items()
    }
    return aggregate(
        cumulative_counts(df, group_by, value_column), group_by, **percentiles
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str, median_column: str
) -> DataFrame:
    """Compute the median per group: the middle value, or the mean of the two middle values."""
    return exact_percentiles(
        df, group_by, value_column, {median_column: Decimal("0.5")}
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows in the group with a higher value. Scales to any group size."""
    df = stage(df, rank_column)
    ranks = project(
        cumulative_counts(df, group_by, value_column),
        *group_by,
        value_column,
        **{rank_column: "int(total - below - ties + 1)"},
    )
    return skew_aware_join(df, ranks, [*group_by, value_column]).select(
        *df.columns, rank_column
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order: str, k: int, rank_column: str
) -> DataFrame:
    """Return the first `k` rows per group by the SQL ordering `order`, numbered from 1 in `rank_column`.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    return with_columns(
        df, **{rank_column: f"row_number() {_over(group_by, f'ORDER BY {order}')}"}
    ).filter(f"{rank_column} <= {k:d}")
