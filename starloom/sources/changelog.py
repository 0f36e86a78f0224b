"""A keyed, merge-on-read table that applies batches of upserts without rewriting existing data."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.frames import observe_metrics, project
from starloom.operators.joins import build_key_filter
from starloom.sources.files import Folder, MissingTableError
from starloom.sources.warehouse import COMMIT_FILE, Warehouse

# Once a table has this many segments, the most recent ones are compacted into one before the next batch.
MAX_SEGMENTS = 64


class UpsertTable:
    """Keeps the row with the highest or lowest `precedence` for each non-null `key` across all batches.

    Batch n writes only inserted and updated rows to `<table>/batch-n`, each with its previous version
    in the struct column `replaced`. The current state is all written rows minus the superseded ones.
    A batch becomes visible once its commit record exists: an interrupted batch can be retried, and
    a committed one is never applied twice. Batch numbers must increase, and concurrent writers
    are not supported.

    Files are sorted by the SQL expressions in `sorted_by`, which default to the key. The first batch and
    the snapshots, which hold the history, are also range-partitioned on that order. Lookups push their
    keys down to the scan, which skips files and pages that cannot contain them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        key: str,
        precedence: str = "row_no",
        highest_wins: bool = True,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = warehouse.spark
        self.key = key
        self._precedence = precedence
        self._order = [F.expr(sql) for sql in sorted_by or [key]]
        self._winners, self._beats = (
            (last_per_key, ">") if highest_wins else (first_per_key, "<")
        )
        self._folder = Folder(warehouse.spark, warehouse.folder_of(table))
        self._last_written: int | None = None

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if nothing has been committed."""
        if self._last_written is not None:
            return self._last_written
        batch_ids = [
            int(name.removeprefix("batch-"))
            for name in self._folder.names()
            if name.startswith("batch-")
        ]
        return next(
            (batch for batch in sorted(batch_ids, reverse=True) if self._commit(batch)),
            None,
        )

    def notes(self, batch: int) -> dict[str, Any] | None:
        """Return the batch's commit metadata, or None if it is not committed."""
        commit = self._commit(batch)
        return commit and commit["notes"]

    def merge(
        self,
        batch: int,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        metrics: Mapping[str, str] | None = None,
        among: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert `rows` as batch number `batch`, unless already committed, and return the batch's changes.

        The changes are the inserted and updated rows, with `replaced` null for inserts. `notes` are stored
        as commit metadata, along with the `metrics` aggregated over the changes. Pass a filter from
        `build_key_filter` that covers the incoming keys as `among` to evaluate `rows` only once.
        """
        segment = f"batch-{batch:d}"
        commit = self._commit(batch)
        if commit is None:
            last_commit = self._commit(self.last_batch())
            if last_commit and last_commit["batch"] > batch:
                raise ValueError(
                    f"Batch {batch} comes after batch {last_commit['batch']} of {self._folder.path}"
                )
            segments = self._compacted(last_commit) if last_commit else []
            changes_df = self._changes_by(
                rows, self._read(last_commit, segments) if last_commit else None, among
            )
            changes_df, observation = observe_metrics(
                changes_df, changed_keys="count(*)", **metrics or {}
            )
            self._write(changes_df, segment)
            commit = {
                "batch": batch,
                "segments": [*segments, segment],
                "schema": changes_df.schema.jsonValue(),
                "notes": {**(notes or {}), **observation.get},
            }
            self._folder.publish_json(f"{segment}/{COMMIT_FILE}", commit)
            self._last_written = batch
        return self._read(commit, [segment])

    def changes(self, batch: int) -> DataFrame:
        """Read a committed batch's changes, as returned by `merge`."""
        return self._read(self._commit(batch), [f"batch-{batch:d}"])

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the result are pushed down to the file scan."""
        log_df = self._log()
        replaced_df = log_df.filter(f"replaced.{self.key} IS NOT NULL").select(
            self.key, f"replaced.{self._precedence}"
        )
        return log_df.join(replaced_df, replaced_df.columns, "left_anti").selectExpr(
            *log_df.columns[:-1]
        )

    def read_matching(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the current rows matching a small set of `rows` on `column`, which must be immutable per key."""
        return self.read_among(build_key_filter(rows, column))

    def read_among(self, among: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows that pass a `build_key_filter` filter. Its column must be immutable per key."""
        return self._matching(self._log(), among)

    def _log(self) -> DataFrame:
        commit = self._commit(self.last_batch())
        if commit is None:
            raise MissingTableError(f"{self._folder.path} has no committed batch")
        return self._read(commit, commit["segments"])

    def _matching(
        self, log_df: DataFrame, among: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self._best(among(log_df.drop("replaced")))

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by the sort order, adding the precedence column to split skewed values."""
        return rows.repartitionByRange(*self._order, self._precedence)

    def _write(self, rows: DataFrame, segment: str) -> None:
        rows.sortWithinPartitions(*self._order).write.parquet(
            f"{self._folder.path}/{segment}", "overwrite"
        )

    def _changes_by(
        self,
        rows: DataFrame,
        log_df: DataFrame | None,
        among: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        source_df = self._best(rows.filter(f"{self.key} IS NOT NULL"))
        row_struct = f"struct({', '.join(rows.columns)})"
        if log_df is None:
            return project(
                self._in_ranges(source_df),
                "*",
                replaced=f"IF(false, {row_struct}, NULL)",
            )
        target_df = project(
            self._matching(log_df, among or build_key_filter(rows, self.key)),
            self.key,
            replaced=row_struct,
        )
        upsert_condition = f"replaced IS NULL OR {self._precedence} {self._beats} replaced.{self._precedence}"
        return (
            source_df.join(target_df, self.key, "left")
            .filter(upsert_condition)
            .selectExpr(*rows.columns, "replaced")
        )

    def _best(self, rows: DataFrame) -> DataFrame:
        return self._winners(rows, [self.key], [self._precedence])

    def _compacted(self, commit: Mapping[str, Any]) -> list[str]:
        """Return the commit's segments, compacting the latest into a snapshot once `MAX_SEGMENTS` is reached.

        A segment is retained while it is larger than all later ones combined, so small batches
        never rewrite a large history. Each list position alternates between a blue and a green snapshot.
        """
        segments = commit["segments"]
        if len(segments) < MAX_SEGMENTS:
            return segments
        sizes = [self._folder.size_of(segment) for segment in segments]
        cutoff = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        snapshot = (
            f"snapshot-{cutoff}-green"
            if f"snapshot-{cutoff}-blue" in segments
            else f"snapshot-{cutoff}-blue"
        )
        compacted_df = self._read(commit, segments[cutoff:]) if cutoff else self.read()
        self._write(self._in_ranges(compacted_df), snapshot)
        return [*segments[:cutoff], snapshot]

    def _read(self, commit: Mapping[str, Any], segments: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(
            *(f"{self._folder.path}/{segment}" for segment in segments)
        )

    def _commit(self, batch: int | None) -> dict[str, Any] | None:
        return (
            None
            if batch is None
            else self._folder.read_json(f"batch-{batch}/{COMMIT_FILE}")
        )


def to_signed_rows(changes_df: DataFrame) -> DataFrame:
    """Convert changes to rows with a `sign` column: 1 for each new row and -1 to retract the row it replaced.

    Summing `sign` times a measure gives the change in that measure's total.
    """
    retractions_df = changes_df.filter("replaced IS NOT NULL").selectExpr(
        "replaced.*", "-1 AS sign"
    )
    return changes_df.selectExpr("* EXCEPT (replaced)", "1 AS sign").unionByName(
        retractions_df
    )
