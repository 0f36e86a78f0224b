"""Gapless surrogate keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, observe_metrics, project
from starloom.sources.scratch import stage

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_PARTITION_ID_STRIDE = 2**33


def add_sequential_id(df: DataFrame, order: Sequence[str], id_column: str) -> DataFrame:
    """Stage the DataFrame and prepend `id_column`, numbered from 1 and ordered by the unique key `order`.

    Rows are range-partitioned, and each partition is sorted and numbered in its own task. Only the
    partition row counts are collected, to compute the starting offsets. The counts come from the
    staged table, so a task retry can't shift the assigned ids.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = project(
        partitioned,
        "*",
        range_no="spark_partition_id()",
        place_in_range=f"monotonically_increasing_id() % {_PARTITION_ID_STRIDE}",
    )
    indexed, observation = observe_metrics(
        indexed, last_range="coalesce(max(range_no), 0)"
    )
    indexed = stage(indexed, id_column)
    max_partition_id = observation.get["last_range"]
    row_counts = (
        dict(aggregate(indexed, ["range_no"], size="count(*)").collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (row_counts.get(partition_id, 0) for partition_id in range(max_partition_id)),
        initial=1,
    )
    id_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no] + place_in_range"
    return indexed.selectExpr(
        f"{id_expr} AS {id_column}", "* EXCEPT (range_no, place_in_range)"
    )
