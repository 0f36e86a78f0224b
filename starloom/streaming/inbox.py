"""Streaming sources for the landing directories that receive a feed's Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.feed import SCHEMAS, to_ddl
from starloom.sources.files import Folder

REPLAY_BATCHES = 3

# Each batch is split into up to one file per core, provided the files have at least this many rows.
MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class Inbox:
    """A feed table's landing directory, with an optional limit on files per micro-batch."""

    table: str
    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(to_ddl(SCHEMAS[self.table]))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def backfill(self, df: DataFrame, num_batches: int = REPLAY_BATCHES) -> "Inbox":
        """Write `df` unless already backfilled, and return an inbox that reads it in about `num_batches` batches."""
        landing_dir = Folder(df.sparkSession, self.folder)
        if not landing_dir.holds("_SUCCESS"):
            rows_per_batch = ceil(df.count() / num_batches)
            num_tasks = (
                min(
                    rows_per_batch // MIN_ROWS_PER_FILE,
                    df.sparkSession.sparkContext.defaultParallelism,
                )
                or 1
            )
            df.write.option(
                "maxRecordsPerFile", ceil(rows_per_batch / num_tasks)
            ).parquet(self.folder, "append")
        num_files = sum(name.endswith(".parquet") for name in landing_dir.names())
        return replace(self, files_per_batch=ceil(num_files / num_batches))


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `apply_batch` at the interval `every` (e.g. '1 minute'), or on available data only."""
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def catch_up(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = start(stream_df, apply_batch, checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
