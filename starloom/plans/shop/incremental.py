"""Incremental batch loads that keep the persisted shop star schema up to date without a full reload."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from starloom.concurrency import run_for_each, run_concurrently
from starloom.functions.numbers import to_total_amount
from starloom.operators.frames import aggregate, literal_table, union_all
from starloom.plans.arrivals import (
    count_rows_per_batch,
    sort_batch_names,
    batch_predicate,
)
from starloom.plans.shop.revision import (
    LINE_CHANGES,
    STORED_SCHEMAS,
    Revision,
    read_star_snapshot,
)
from starloom.plans.shop.sales import WarehouseSales
from starloom.session import broadcasts_up_to, compact_parquet
from starloom.sources.batches import BatchedTables
from starloom.sources.feed import SHOP_SCHEMAS, Feed, get_primary_key
from starloom.sources.scratch import staging_area
from starloom.sources.warehouse import Warehouse

# Keep broadcasts small: a batch joins its tables dozens of times, and each broadcast passes through the driver uncompressed.
MAX_BROADCAST_BYTES = 256 * 1024

_CHANGE_METRICS = {
    "inserted": "count_if(old_digest IS NULL AND new_digest IS NOT NULL)",
    "updated": "count_if(old_digest != new_digest)",
    "deleted": "count_if(old_digest IS NOT NULL AND new_digest IS NULL)",
}
_COUNTS = {"line_count": "count(*)", "gold_lines": "count_if(segment_client = 'Gold')"}
_AMOUNTS = {
    "revenue": "total_amount",
    "paid": "amount_paid",
    "refunds": "refund_amount",
}
_TOTALS = _COUNTS | {
    name: to_total_amount(f"sum({column})") for name, column in _AMOUNTS.items()
}
_REPORT_SCHEMA = {
    "batch_name": "string",
    **dict.fromkeys(("rows_in", *_CHANGE_METRICS, *_COUNTS), "bigint"),
    **dict.fromkeys(_AMOUNTS, "decimal(28,2)"),
}


class IncrementalStar:
    """An incrementally loaded star schema whose denormalized order lines match a full load after every batch.

    Raw rows are retained, so orphans are loaded once their parent arrives and duplicates are resolved by
    `row_no` regardless of arrival order. Each batch commits atomically across all tables. Surrogate keys
    are stable and dimension members are never deleted. The city lookup must be the same for all batches.
    """

    def __init__(self, warehouse: Warehouse, name: str = "incremental_star") -> None:
        self._spark = warehouse.spark
        self._store = BatchedTables(warehouse, name, STORED_SCHEMAS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension tables as of the latest commit, for querying with `WarehouseSales`."""
        return read_star_snapshot(self._store, len(self._store.commits()))

    def catch_up(self, feed: Feed, backfill_until: date) -> DataFrame:
        """Apply any backfill or monthly batches of an append-only feed that have new rows, then return `report()`."""
        applied_row_counts: Counter[str] = Counter()
        for commit in self._store.commits():
            applied_row_counts[commit["batch_name"]] += commit["rows_in"]
        arrival_times = union_all(
            feed[table].select("landed_at") for table in SHOP_SCHEMAS
        )
        for name, row_count in count_rows_per_batch(
            arrival_times, backfill_until
        ).items():
            if applied_row_counts.get(name) != row_count:
                raw_tables = {
                    table: feed[table].filter(batch_predicate([name], backfill_until))
                    for table in SHOP_SCHEMAS
                }
                self.apply(name, raw_tables, feed["ref_regions"])
        return self.report()

    def apply(
        self, name: str, raw_tables: Mapping[str, DataFrame], city_lookup: DataFrame
    ) -> None:
        """Apply a batch of the seven raw tables idempotently, skipping rows already ingested under this name."""
        commits = self._store.commits()
        batch_no = len(commits)
        prior_batch_nos = _find_batches_by_name(name, commits)

        def ingest_table(table: str) -> DataFrame:
            new_rows = raw_tables[table].join(
                self._store.read(table, prior_batch_nos), "row_no", "left_anti"
            )
            sort_key = (
                "order_id"
                if "order_id" in SHOP_SCHEMAS[table]
                else get_primary_key(table)
            )
            return self._store.write(table, batch_no, new_rows, sort_key)

        with compact_parquet(self._spark):
            ingested_tables = run_for_each(self._spark, SHOP_SCHEMAS, ingest_table)
        rows_in = union_all(
            df.select("row_no") for df in ingested_tables.values()
        ).count()
        if prior_batch_nos and not rows_in:
            return
        with (
            staging_area(self._spark),
            compact_parquet(self._spark),
            broadcasts_up_to(self._spark, MAX_BROADCAST_BYTES),
        ):
            Revision(self._store, batch_no, city_lookup).write()
        metric_tasks = {
            "effects": lambda: self._effects([batch_no]),
            "totals": lambda: self._totals(batch_no),
        }
        self._store.commit(
            batch_no,
            {
                "batch_name": name,
                "rows_in": rows_in,
                **run_concurrently(self._spark, metric_tasks),
            },
        )

    def report(self) -> DataFrame:
        """Return one row per batch name with its input row count, order line change counts and running totals.

        Late-arriving rows are attributed to their own month even if a later month was already applied,
        so the last row always matches the totals of the persisted star schema.
        """
        commits = self._store.commits()
        snapshot_totals = [
            dict.fromkeys(_TOTALS, 0),
            *(commit["totals"] for commit in commits),
        ]
        report_rows = []
        running_totals = dict.fromkeys(_TOTALS, Decimal(0))
        for name in sort_batch_names(commit["batch_name"] for commit in commits):
            batch_nos = _find_batches_by_name(name, commits)
            change_counts = (
                commits[batch_nos[0]]["effects"]
                if len(batch_nos) == 1
                else self._effects(batch_nos)
            )
            for metric in running_totals:
                running_totals[metric] += sum(
                    Decimal(snapshot_totals[i + 1][metric])
                    - Decimal(snapshot_totals[i][metric])
                    for i in batch_nos
                )
            rows_in = sum(commits[batch_no]["rows_in"] for batch_no in batch_nos)
            report_rows.append(
                (
                    name,
                    rows_in,
                    *(change_counts[change_type] for change_type in _CHANGE_METRICS),
                    *running_totals.values(),
                )
            )
        return literal_table(self._spark, _REPORT_SCHEMA, report_rows)

    def _effects(self, batch_nos: Sequence[int]) -> dict[str, int]:
        """Count the net order line inserts, updates and deletes across the given batches."""
        line_changes = self._store.read(LINE_CHANGES, batch_nos)
        if len(batch_nos) > 1:
            digest_exprs = {
                "old_digest": "min_by(old_digest, batch_no)",
                "new_digest": "max_by(new_digest, batch_no)",
            }
            line_changes = aggregate(line_changes, ["order_item_id"], **digest_exprs)
        return aggregate(line_changes, **_CHANGE_METRICS).first().asDict()

    def _totals(self, batch_no: int) -> dict[str, int | Decimal]:
        lines = WarehouseSales(read_star_snapshot(self._store, batch_no + 1)).rows(
            "segment_client", *_AMOUNTS.values()
        )
        return aggregate(lines, **_TOTALS).first().asDict()


def _find_batches_by_name(name: str, commits: Sequence[Mapping]) -> list[int]:
    return [
        batch_no
        for batch_no, commit in enumerate(commits)
        if commit["batch_name"] == name
    ]
