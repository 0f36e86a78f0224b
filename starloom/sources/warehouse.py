"""A directory of named Parquet tables, each of which can be replaced atomically."""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.concurrency import run_for_each
from starloom.session import configure_session
from starloom.sources.files import Folder, MissingTableError
from starloom.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
LOAD_ID = "load_id"
_SLOTS = ("blue", "green")


class Warehouse:
    """Tables under `<root>/<table>/`, with one writer per table at a time.

    Each table alternates between blue and green subdirectories. A load writes to the inactive one and
    then publishes a commit record there; readers use the subdirectory with the latest commit. An interrupted
    load therefore leaves the previous version intact, and a new version can be computed from the current one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = str(root)
        self._folder = Folder(spark, self.root)

    @classmethod
    def under(cls, spark: SparkSession, work_dir: str | None) -> "Warehouse":
        """Return the warehouse under `work_dir`, or a new one in the scratch directory if none is given."""
        return cls(spark, f"{work_dir or scratch_path(spark, 'work')}/warehouse")

    def __contains__(self, table: str) -> bool:
        return self._latest_commit(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, self._required_commit(table))

    def read_together(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables linked by surrogate keys. They must have the same `LOAD_ID` in their commit metadata."""
        commits = {table: self._required_commit(table) for table in tables}
        if len({commit["notes"].get(LOAD_ID) for commit in commits.values()}) > 1:
            raise MissingTableError(
                f"{', '.join(commits)} in {self.root} stem from different loads; load them again"
            )
        return {table: self._read(table, commit) for table, commit in commits.items()}

    def folder_of(self, table: str) -> str:
        """Return the table's directory. The name must be a valid identifier to prevent path traversal."""
        if not table.isidentifier():
            raise ValueError(f"Not a table name: {table!r}")
        return f"{self.root}/{table}"

    def location(self, table: str) -> str:
        """Return the directory containing the table's current Parquet files, for external readers."""
        return self._path(table, self._required_commit(table))

    def notes(self, table: str) -> dict[str, Any]:
        """Return the table's latest commit metadata, or an empty dict if the table does not exist."""
        commit = self._latest_commit(table)
        return commit["notes"] if commit else {}

    def create_views(self) -> None:
        """Register each table's current version as a temporary view of the same name for `spark.sql`."""
        for table in self._folder.names():
            if table.isidentifier() and table in self:
                self[table].createOrReplaceTempView(table)

    def row_counts(self, tables: Iterable[str]) -> dict[str, int]:
        """Count the rows in each of the given tables."""
        return run_for_each(self.spark, tables, lambda table: self[table].count())

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, record `notes` as commit metadata, and return the stored table."""
        publish = self.draft(table, df, partition_by, notes)
        publish()
        return self[table]

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Callable[[], None]:
        """Write the table's next version and return a function that commits it.

        Related tables can all be written first and then committed in quick succession.
        """
        last_commit = self._latest_commit(table)
        commit = {
            "version": last_commit["version"] + 1 if last_commit else 0,
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "notes": dict(notes or {}),
        }
        path = self._path(table, commit)
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_by
        )

        def publish() -> None:
            Folder(self.spark, path).publish_json(COMMIT_FILE, commit)
            logger.info("Replaced table %s in %s", table, self.root)

        return publish

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Iterable[int]
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others untouched.

        Partitions are replaced one at a time, so an interrupted call must be retried. `df` is
        evaluated twice and must not be derived from the target table.
        """
        commit = self._required_commit(table)
        path = self._path(table, commit)
        partition_column = commit["partition_by"]
        input_partitions = {
            row[partition_column]
            for row in df.select(partition_column).distinct().collect()
        }
        partitions = set(partitions)
        if not input_partitions <= partitions:
            raise ValueError(
                f"Rows fall outside the partitions to replace: {partition_column} in {input_partitions - partitions}"
            )
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partition_column
        )
        for partition in partitions - input_partitions:
            df.drop(partition_column).limit(0).write.parquet(
                f"{path}/{partition_column}={partition:d}", "overwrite"
            )

    def _read(self, table: str, commit: Mapping[str, Any]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            self._path(table, commit)
        )

    def _path(self, table: str, commit: Mapping[str, Any]) -> str:
        return f"{self.folder_of(table)}/{_SLOTS[commit['version'] % len(_SLOTS)]}"

    def _latest_commit(self, table: str) -> dict[str, Any] | None:
        commits = (
            self._folder.read_json(f"{table}/{slot}/{COMMIT_FILE}") for slot in _SLOTS
        )
        return max(
            filter(None, commits), key=lambda commit: commit["version"], default=None
        )

    def _required_commit(self, table: str) -> dict[str, Any]:
        commit = self._latest_commit(table)
        if commit is None:
            raise MissingTableError(
                f"Table {table} is not loaded in the warehouse at {self.root}"
            )
        return commit
