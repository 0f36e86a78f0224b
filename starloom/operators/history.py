"""Slowly changing dimensions, with versions valid from `date_debut` (inclusive) to `date_fin` (exclusive).

Updates are deduplicated to one per key and day before the versioning windows run, so a window
partition is bounded by the number of calendar days, however often a key is updated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.operators.dedup import last_per_key
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import distinct_keys, skew_aware_join
from starloom.sources.warehouse import Warehouse

OPEN_END_DATE = date(9999, 12, 31)


def build_scd2_versions(
    states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive states (one per key and `date_debut`) with equal `tracked_columns` into versions.

    Each version keeps the columns of its first state and adds `version_no`, `date_fin` and `is_current`.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY date_debut)"
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    changes = with_columns(
        states, opens=f"NOT ({tracked_struct} <=> lag({tracked_struct}) {window})"
    ).filter("opens")
    return project(
        changes,
        *states.columns,
        version_no=f"row_number() {window}",
        date_fin=f"coalesce(lead(date_debut) {window}, {literal(OPEN_END_DATE)})",
        is_current=f"lead(date_debut) {window} IS NULL",
    )


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each fact to the version valid on its `date_column`. Facts that predate all versions match the first."""
    validity_condition = f"({date_column} >= date_debut OR version_no = 1) AND ({date_column} < date_fin OR is_current)"
    return skew_aware_join(facts, history, key, "inner").filter(validity_condition)


@dataclass(frozen=True)
class Scd2Table:
    """A persisted dimension whose `tracked` columns are versioned (Type 2) and `overwritten` columns are Type 1.

    Updates must contain the key, those columns, `landed_on` (the arrival date) and `sequence`, which
    orders updates within a day. Only the last update per key and day is applied.
    """

    name: str
    key: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...]

    def build(self, updates: DataFrame) -> DataFrame:
        """Build the full version history from all updates without persisting it."""
        return self._versions(self._daily_states(updates)).drop("last_update")

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the version history from the warehouse."""
        return warehouse[self.name].drop("last_update")

    def merge(self, warehouse: Warehouse, updates: DataFrame) -> None:
        """Merge a batch of updates, closing and opening versions. Batches must be merged in arrival order.

        Each key stores its latest update as a high-water mark. Anything not newer is treated as already
        merged, so replaying a batch is idempotent. Keys without updates are carried over unchanged.
        """
        states = self._daily_states(updates)
        if self.name not in warehouse:
            warehouse.replace(self.name, self._versions(states))
            return
        history = warehouse[self.name]
        updated_keys = distinct_keys(updates, self.key)
        affected_versions = skew_aware_join(
            history, updated_keys, self.key, "left_semi"
        ).select(states.columns)
        merged = self._versions(self._continued(affected_versions, states))
        warehouse.replace(
            self.name,
            merged.unionByName(
                skew_aware_join(history, updated_keys, self.key, "left_anti")
            ),
        )

    def _daily_states(self, updates: DataFrame) -> DataFrame:
        return project(
            last_per_key(
                updates.filter(f"{self.key} IS NOT NULL"),
                [self.key, "landed_on"],
                ["sequence"],
            ),
            self.key,
            *self.overwritten,
            *self.tracked,
            date_debut="landed_on",
            last_update="struct(landed_on, sequence)",
        )

    def _continued(self, stored: DataFrame, states: DataFrame) -> DataFrame:
        """Append newer states to the stored versions. A new state replaces a version that starts on the same day."""
        combined = with_columns(stored, is_new="false").unionByName(
            with_columns(states, is_new="true")
        )
        high_water_mark = (
            f"max(IF(is_new, NULL, last_update)) OVER (PARTITION BY {self.key})"
        )
        candidates = with_columns(combined, seen=high_water_mark).filter(
            "NOT is_new OR seen IS NULL OR last_update > seen"
        )
        next_start_date = f"lead(date_debut) OVER (PARTITION BY {self.key} ORDER BY date_debut, is_new)"
        return (
            with_columns(candidates, next_day=next_start_date)
            .filter("NOT (next_day <=> date_debut)")
            .select(states.columns)
        )

    def _versions(self, states: DataFrame) -> DataFrame:
        latest_values = {
            name: f"max_by({name}, last_update) OVER (PARTITION BY {self.key})"
            for name in (*self.overwritten, "last_update")
        }
        versions = build_scd2_versions(
            with_columns(states, **latest_values), self.key, self.tracked
        )
        validity_columns = ("date_debut", "date_fin", "is_current")
        return versions.select(
            self.key,
            "version_no",
            *self.overwritten,
            *self.tracked,
            *validity_columns,
            "last_update",
        )
