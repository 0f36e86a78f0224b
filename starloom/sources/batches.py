"""Append-only tables that are committed together in batches."""

from collections.abc import Iterable, Mapping
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame

from starloom.operators.frames import with_columns, literal_table, project
from starloom.sources.feed import Schema, to_ddl
from starloom.sources.files import Folder
from starloom.sources.warehouse import COMMIT_FILE, Warehouse


class BatchedTables:
    """Append-only tables stored under `<name>/batch-n/<table>`, with a zero-based `batch_no` on each row.

    A single commit record covers all tables in a batch, so the batch becomes visible atomically.
    A retry overwrites the output of an interrupted batch. Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schemas: Mapping[str, Schema]
    ) -> None:
        self.spark = warehouse.spark
        self._folder = Folder(warehouse.spark, warehouse.folder_of(name))
        self._schemas = {
            table: {**schema, "batch_no": "int"} for table, schema in schemas.items()
        }

    def commits(self) -> list[dict[str, Any]]:
        """Return the metadata of each committed batch, in batch order."""
        records = (
            self._folder.read_json(f"batch-{batch_no}/{COMMIT_FILE}")
            for batch_no in count()
        )
        return list(takewhile(lambda record: record is not None, records))

    def read(self, table: str, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the rows appended to a table by the given batches."""
        paths = [self._path(table, batch_no) for batch_no in batch_numbers]
        schema = self._schemas[table]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else literal_table(self.spark, schema, [])
        )

    def write(
        self, table: str, batch_no: int, df: DataFrame, sorted_by: str
    ) -> DataFrame:
        """Write one batch of a table, sorted within partitions by `sorted_by`, and read it back."""
        cast_exprs = {
            name: f"CAST({name} AS {data_type})"
            for name, data_type in self._schemas[table].items()
        }
        df = project(with_columns(df, batch_no=f"{batch_no:d}"), **cast_exprs)
        df.sortWithinPartitions(sorted_by).write.parquet(
            self._path(table, batch_no), "overwrite"
        )
        return self.read(table, [batch_no])

    def commit(self, batch_no: int, metadata: Mapping[str, Any]) -> None:
        """Commit a batch, making it visible to readers. Call this only after writing all of its tables."""
        self._folder.publish_json(f"batch-{batch_no:d}/{COMMIT_FILE}", dict(metadata))

    def _path(self, table: str, batch_no: int) -> str:
        return f"{self._folder.path}/batch-{batch_no:d}/{table}"
