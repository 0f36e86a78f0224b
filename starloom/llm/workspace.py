"""Scratch space for operators that make multiple passes over a corpus."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.session import configured, configure_session
from starloom.sources.files import TemporaryFolder
from starloom.sources.scratch import staging_area, staging_path

# Every pass materializes its output, so its shuffle files are not needed afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(
    spark: SparkSession, label: str, settings: Mapping[str, str] | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up shuffle files after each pass, and all staged tables when the context exits.

    Yields a function that materializes a single result to a table that remains available after exit.
    """
    path = staging_path(configure_session(spark), label)
    with staging_area(spark), configured(
        spark, {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
    ):
        yield partial(_materialize, path)


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Chain the named steps, materializing each output as Parquet, and return the final table.

    A step's output is deleted as soon as the next step completes, so at most two are stored at any time.
    """
    spark = configure_session(rows.sparkSession)
    base_path = staging_path(spark, "steps")
    previous_folder = None
    for name, step in steps:
        folder = TemporaryFolder(spark, base_path, name)
        with staging_area(spark), configured(spark, _SHUFFLE_CLEANUP_CONF):
            rows = _materialize(f"{folder.path}/rows", step(rows))
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return rows


def _materialize(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
