"""Incremental loads of new order rows into the orders table and the monthly mart."""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from starloom.concurrency import run_for_each
from starloom.functions.dates import Period, in_periods, month_key
from starloom.functions.sql import case_label, literal, is_in
from starloom.operators.frames import (
    aggregate,
    with_columns,
    literal_table,
    project,
    union_all,
)
from starloom.plans.arrivals import (
    BACKFILL,
    batch_name_expr,
    count_rows_per_batch,
    sort_batch_names,
    batch_predicate,
)
from starloom.plans.ventes import cleaning, marts
from starloom.plans.ventes.fact import IN_CALENDAR
from starloom.plans.ventes.orders import FeedOrders
from starloom.sources.changelog import UpsertTable, to_signed_rows
from starloom.sources.feed import Feed
from starloom.sources.scratch import stage, staging_area
from starloom.sources.warehouse import Warehouse

MART_TABLE = "mart_monthly_by_month"
RESTATEMENTS_TABLE = "mart_monthly_restatements"
PROGRESS_TABLE = "mart_monthly_progress"
_MART_KEY = (
    "annee",
    "mois",
    "periode_ramadan",
    "region_admin",
    "zone_geo",
    "categorie",
)
_MART_PARTITION = "annee_mois"

_BY_ORDER_MONTH = (month_key("date_commande"), "id_commande")
_REFERENCE_TABLES = ("raw_clients", "raw_produits", "ref_regions")

_WAS_VALID = "coalesce(replaced.is_valid, false)"
_CHANGE_METRICS = {
    "inserted": f"count_if(is_valid AND NOT {_WAS_VALID})",
    "updated": f"count_if(is_valid AND {_WAS_VALID})",
    "deleted": f"count_if(NOT is_valid AND {_WAS_VALID})",
}
_BATCH_SCHEMA = {
    "batch_name": "string",
    **dict.fromkeys(("rows_in", *_CHANGE_METRICS, "table_rows"), "bigint"),
}


class IncrementalOrders:
    """The latest row per order, maintained by batch upserts.

    An invalid latest row is kept as a tombstone so that a late-arriving older row cannot restore the order.
    """

    def __init__(self, warehouse: Warehouse, table: str = "orders") -> None:
        self.latest = UpsertTable(
            warehouse, table, "id_commande", sorted_by=_BY_ORDER_MONTH
        )

    def merge(self, batch: int, raw: DataFrame, **notes: object) -> DataFrame:
        """Upsert raw orders under ID `batch`, unless it is already committed, and return the batch's changes."""
        parsed = with_columns(
            cleaning.parse_orders(raw), is_valid=cleaning.IS_VALID_ORDER
        )
        return self.latest.merge(batch, parsed, notes, _CHANGE_METRICS)

    def read(self, city_list: DataFrame) -> DataFrame:
        """Return the current snapshot of cleaned orders."""
        return cleaning.filter_valid_orders(
            self.latest.read().drop("is_valid"), city_list
        )

    def batches(self, after: int = -1) -> dict[int, dict]:
        """Return the metadata of committed batches with IDs above `after`, keyed and ordered by batch ID."""
        last_batch = self.latest.last_batch()
        batch_ids = range(after + 1, 0 if last_batch is None else last_batch + 1)
        return {
            batch: notes
            for batch in batch_ids
            if (notes := self.latest.notes(batch)) is not None
        }

    def net_effects(self, batches: Sequence[int]) -> dict[str, int]:
        """Return the net counts of inserted, updated and deleted orders, treating `batches` as a single batch."""
        if len(batches) == 1:
            return self.latest.notes(batches[0])
        changes_per_order = aggregate(
            union_all(map(self.latest.changes, batches)),
            ["id_commande"],
            gained=f"sum(int(is_valid) - int({_WAS_VALID}))",
            was_valid=f"min_by({_WAS_VALID}, row_no)",
        )
        totals = aggregate(
            changes_per_order,
            inserted="coalesce(sum(greatest(gained, 0)), 0)",
            updated="count_if(gained = 0 AND was_valid)",
            deleted="coalesce(sum(greatest(-gained, 0)), 0)",
        )
        return totals.first().asDict()


def upsert_by_month(
    raw: DataFrame, orders: IncrementalOrders, backfill_until: date
) -> DataFrame:
    """Upsert the backfill, then each later arrival month, and return change metrics for each.

    The feed is append-only, so a month with an unchanged row count is up to date and only its arrival
    timestamps are read. A month with new rows is merged again, which is a no-op for the rows that
    were already merged.
    """
    source_counts = count_rows_per_batch(raw, backfill_until)
    merged_counts = {
        notes["batch_name"]: notes["rows_in"] for notes in orders.batches().values()
    }
    pending_batches = [
        name
        for name, count in source_counts.items()
        if merged_counts.get(name) != count
    ]
    with staging_area(raw.sparkSession):
        pending_rows = with_columns(
            raw.filter(batch_predicate(pending_batches, backfill_until)),
            batch_name=batch_name_expr(backfill_until),
        )
        pending_rows = stage(pending_rows, "order_batches", partition_by="batch_name")
        for batch, name in enumerate(pending_batches, len(orders.batches())):
            orders.merge(
                batch,
                pending_rows.filter(f"batch_name = {literal(name)}"),
                batch_name=name,
                rows_in=source_counts[name],
            )
    batches = orders.batches()
    report = []
    table_rows = 0
    for name in sort_batch_names(merged_counts | source_counts):
        net_changes = orders.net_effects(
            [batch for batch, notes in batches.items() if notes["batch_name"] == name]
        )
        table_rows += net_changes["inserted"] - net_changes["deleted"]
        report.append(
            (
                name,
                (merged_counts | source_counts)[name],
                *(net_changes[metric] for metric in _CHANGE_METRICS),
                table_rows,
            )
        )
    return literal_table(raw.sparkSession, _BATCH_SCHEMA, report)


class IncrementalMart:
    """The monthly mart, partitioned by month so that each order batch restates only the months it affects.

    Distinct client counts are non-additive and cannot be updated from deltas, so affected months are
    recomputed from the stored orders. `feed` provides the client, product and city reference data.
    """

    def __init__(self, feed: Feed, warehouse: Warehouse) -> None:
        self._feed = feed
        self._warehouse = warehouse
        self._orders = IncrementalOrders(warehouse, "mart_orders")

    def read(self) -> DataFrame:
        """Read the stored mart without its partition column."""
        return self._warehouse[MART_TABLE].drop(_MART_PARTITION)

    def catch_up(self, cutover: date) -> DataFrame:
        """Backfill from the rows landed before `cutover`, then apply the arrival months that have new rows.

        If nothing has changed since the last call, nothing is written and the previous result is returned.
        """
        raw = self._feed["raw_commandes"]
        source_counts = count_rows_per_batch(raw, cutover)
        self.initialize(
            raw.filter(f"landed_at < {literal(cutover)}"),
            arrivals={BACKFILL: source_counts[BACKFILL]},
        )
        last_batch = self._orders.latest.last_batch()
        merged_counts = self._orders.latest.notes(last_batch).get("arrivals", {})
        pending_batches = [
            name
            for name, count in source_counts.items()
            if merged_counts.get(name) != count
        ]
        is_replay = (
            last_batch > 0 and not pending_batches and not self._references_changed()
        )
        return self.apply(
            last_batch if is_replay else last_batch + 1,
            raw.filter(batch_predicate(pending_batches, cutover)),
            arrivals=source_counts,
        )

    def initialize(self, raw: DataFrame, **notes: object) -> None:
        """Run the initial load as batch 0, unless the mart already exists."""
        if MART_TABLE not in self._warehouse:
            initial_orders = self._orders.merge(0, raw, **notes).drop("replaced")
            self._record_progress(0, [])
            self._warehouse.replace(
                MART_TABLE, self._mart_of(initial_orders), _MART_PARTITION
            )

    def apply(self, batch: int, raw: DataFrame, **notes: object) -> DataFrame:
        """Apply an incremental batch and return the mart rows it adds, changes or removes.

        Restatements are persisted before the mart is updated, so replaying the latest batch produces
        the same mart and result, even after an interruption. A later batch also restates any months
        left pending by an interrupted one.
        """
        self._orders.merge(batch, raw, **notes)
        if pending_batches := self._orders.batches(
            after=self._warehouse.notes(PROGRESS_TABLE).get("batch", 0)
        ):
            with staging_area(raw.sparkSession):
                self._restate(batch, self._touched_months(pending_batches))
        return self._warehouse[RESTATEMENTS_TABLE]

    def _touched_months(self, batches: Iterable[int]) -> list[int]:
        """Return the months affected by `batches`.

        If the reference data has changed, all batches are used, since new clients or products can affect any month.
        """
        batches = self._orders.batches() if self._references_changed() else batches
        changes = to_signed_rows(
            union_all(map(self._orders.latest.changes, batches))
        ).filter(f"is_valid AND {IN_CALENDAR}")
        return sorted(
            month
            for (month,) in changes.selectExpr(month_key("date_commande"))
            .distinct()
            .collect()
        )

    def _restate(self, batch: int, months: list[int]) -> None:
        affected_orders = self._orders.latest.read().filter(
            in_periods("date_commande", map(_month_date_range, months))
        )
        recomputed = stage(self._mart_of(affected_orders), "restated_months")
        if self._warehouse.notes(RESTATEMENTS_TABLE).get("batch", -1) < batch:
            existing = self._warehouse[MART_TABLE].filter(
                is_in(_MART_PARTITION, months)
            )
            self._warehouse.replace(
                RESTATEMENTS_TABLE,
                _compute_restatements(existing, recomputed),
                notes={"batch": batch},
            )
        self._warehouse.replace_partitions(MART_TABLE, recomputed, months)
        self._record_progress(batch, months)

    def _record_progress(self, batch: int, months: list[int]) -> None:
        restated_months = literal_table(
            self._feed.spark, {_MART_PARTITION: "int"}, [[month] for month in months]
        )
        self._warehouse.replace(
            PROGRESS_TABLE,
            restated_months,
            notes={"batch": batch, "reference_rows": self._reference_rows},
        )

    def _references_changed(self) -> bool:
        return (
            self._warehouse.notes(PROGRESS_TABLE).get("reference_rows")
            != self._reference_rows
        )

    @cached_property
    def _reference_rows(self) -> dict[str, int]:
        return run_for_each(
            self._feed.spark, _REFERENCE_TABLES, lambda table: self._feed[table].count()
        )

    def _mart_of(self, latest_orders: DataFrame) -> DataFrame:
        mart = marts.monthly(FeedOrders(self._feed, latest_orders))
        return with_columns(mart, **{_MART_PARTITION: "annee * 100 + mois"}).hint(
            "rebalance", _MART_PARTITION
        )


def _month_date_range(month: int) -> Period:
    year, month = divmod(month, 100)
    return date(year, month, 1), date(year, month, monthrange(year, month)[1])


def _compute_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    value_struct = (
        f"struct({', '.join(name for name in new.columns if name not in _MART_KEY)})"
    )
    joined = project(old, *_MART_KEY, old=value_struct).join(
        project(new, *_MART_KEY, new=value_struct), list(_MART_KEY), "full"
    )
    return project(
        joined.filter("NOT (old <=> new)"),
        *_MART_KEY,
        change_kind=case_label(
            {"added": "old IS NULL", "removed": "new IS NULL"}, "changed"
        ),
        old_ca_ttc="old.ca_ttc",
        new_ca_ttc="new.ca_ttc",
        old_clients="old.nb_clients_actifs",
        new_clients="new.nb_clients_actifs",
    )
