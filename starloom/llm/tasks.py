"""Helpers for running vectorized code inside Spark tasks, on slices of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import to_flat_numpy, lengths_to_offsets, find_runs
from starloom.sources.files import Folder
from starloom.sources.scratch import scratch_path

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def make_column_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Wrap a function that takes one Arrow array as an Arrow UDF."""
    _prepare_session(spark)
    return F.arrow_udf(
        lambda values: _call_and_release_memory(compute, values), result_type
    )


def make_value_udf(
    spark: SparkSession, compute: Callable[[pa.Scalar], Any], result_type: str
) -> Callable[[Column], Column]:
    """Like `make_column_udf`, but for a function that takes one scalar and returns structs as tuples."""
    arrow_type = to_arrow_type(StructType.fromDDL(result_type))
    return make_column_udf(
        spark, lambda values: pa.array(map(compute, values), arrow_type), result_type
    )


def map_partitions(
    df: DataFrame, compute: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `compute` to each partition's batch iterator. It must yield named columns matching `schema`."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(batches):
        yield from (
            pa.record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to slices with about `slice_bytes` of `text`. A slice may exceed that by one whole text."""
    return map_partitions(
        df, lambda batches: map(compute, _slice_batches(batches, slice_bytes)), schema
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to batches of small groups, never splitting a group. `key` must be numeric and non-null."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(
            limit_batch_size(SLICE_ROWS, batches), key
        ):
            yield from compute(batch)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group. The caller is responsible for bounding the group sizes."""
    arrow_schema = _prepare(df.sparkSession, schema)
    process_group = partial(_call_and_release_memory, compute)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(process_group(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    arrow_schema = _prepare(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    process_cogroup = partial(_call_and_release_memory, compute)
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            process_cogroup(left_group, right_group), arrow_schema
        ),
        schema,
    )


def limit_batch_size(max_rows: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_rows` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _slice_batches(batches: Batches, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = to_flat_numpy(pc.binary_length(batch["text"]).fill_null(0))
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, length)


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = to_flat_numpy(batch[key])
        last_group_start = np.searchsorted(keys, keys[-1])
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _call_and_release_memory(
    compute: Callable[..., Any], *inputs: pa.Array | pa.Table
) -> Any:
    """Call `compute`, then release unused memory if the inputs are large enough to justify the overhead."""
    result = compute(*inputs)
    if sum(values.nbytes for values in inputs) >= SLICE_BYTES // 4:
        _release_memory()
    return result


def _release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and their allocators would retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    _prepare_session(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at `SLICE_BYTES`, unless a limit is already configured.

    The cap matters because each batch is copied several times off-heap.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, even if it isn't installed there or submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, scratch_path(spark, "code"))
        folder.write_bytes("starloom-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.url}/starloom-tasks.zip")
        _shipped_to.add(spark.sparkContext.applicationId)
