"""Intermediate tables in the cluster's shared checkpoint directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import TemporaryFolder

_roots: dict[str, str] = {}
_roots_lock = Lock()
_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    return f"{_root(spark)}/{prefix}-{uuid4().hex}"


def staging_path(spark: SparkSession, prefix: str) -> str:
    """Like `scratch_path`, but scoped to the lifetime of the active `staging_area`, if any."""
    return f"{_staging_folder.get() or _root(spark)}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize the DataFrame as a scratch table and read it back.

    Use this for results shared by several downstream steps. Unlike a cache, the table survives executor
    loss, truncates the lineage and gives the planner an accurate size for choosing join strategies.
    """
    spark = df.sparkSession
    path = staging_path(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit. Jobs must write their results before then."""
    staging_dir = TemporaryFolder(spark, _root(spark), "staging")
    token = _staging_folder.set(staging_dir.path)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        staging_dir.remove()


def _root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _roots_lock:
        if app_id not in _roots:
            _roots[app_id] = TemporaryFolder(
                spark, _get_shared_folder(spark), "starloom"
            ).path
    return _roots[app_id]


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, or fall back to a SQL warehouse path, which executors must also share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/starloom-scratch"
    )
