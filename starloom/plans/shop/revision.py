"""Incremental update of a stored star schema from one batch of raw shop rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starloom.concurrency import run_for_each, run_concurrently
from starloom.functions.labels import revenue_segment
from starloom.functions.numbers import to_total_amount
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import aggregate, with_columns, project, union_all
from starloom.operators.joins import distinct_keys, build_key_filter
from starloom.operators.numbering import add_sequential_id
from starloom.plans.shop import cleaning, dimensions
from starloom.plans.shop.lines import IS_SOLD, flag_returned
from starloom.plans.shop.measures import LINE_COLUMNS
from starloom.plans.shop.sales import WarehouseSales
from starloom.plans.shop.schema import DIMENSIONS, FACT_TABLE, STAR_SCHEMAS
from starloom.plans.shop.star import fact_sales, with_order_year
from starloom.sources.batches import BatchedTables
from starloom.sources.feed import SHOP_SCHEMAS, get_primary_key, texts
from starloom.sources.scratch import stage

LINE_CHANGES = "line_changes"

# Tables whose rows can be updated. In a new row version, `replaces` is the batch number of the superseded version.
_VERSIONED_SCHEMAS = {
    "dim_customer": {
        **STAR_SCHEMAS["dim_customer"],
        "row_no": "bigint",
        "spending": "decimal(28,2)",
    },
    "dim_product": {**STAR_SCHEMAS["dim_product"], "row_no": "bigint"},
    FACT_TABLE: STAR_SCHEMAS[FACT_TABLE],
}
STORED_SCHEMAS = {
    **SHOP_SCHEMAS,
    **{table: STAR_SCHEMAS[table] for table in DIMENSIONS},
    **{
        table: {**schema, "replaces": "int"}
        for table, schema in _VERSIONED_SCHEMAS.items()
    },
    LINE_CHANGES: {"order_item_id": "bigint", **texts("old_digest", "new_digest")},
}

_ORDER_TABLES = [
    table for table, schema in SHOP_SCHEMAS.items() if "order_id" in schema
]
# These tables are deduplicated on their own primary key, so duplicates can span different orders.
_CROSS_ORDER_DEDUP_TABLES = ("shop_order_items", "shop_returns")
# Each batch runs about twenty lookups against the history, so its Bloom filters are smaller than the default.
_BLOOM_FILTER_WORDS = 2**17


def read_star_snapshot(store: BatchedTables, num_batches: int) -> dict[str, DataFrame]:
    """Read the fact and dimension tables as of the first `num_batches` batches."""
    star = {
        table: _read_table_snapshot(store, table, num_batches)
        for table in (*DIMENSIONS, FACT_TABLE)
    }
    return star | {FACT_TABLE: with_order_year(star[FACT_TABLE])}


class Revision:
    """Recomputes the orders and customers affected by a batch, once its raw rows are in the store.

    New rows can resolve an orphan or change which duplicate is kept, but never invalidate a valid row.
    Order lines and dimension members are therefore inserted or versioned, never deleted. The surrogate
    key of a customer, product or line is the `row_no` of the row that first introduced it.
    """

    def __init__(self, store: BatchedTables, batch: int, city_list: DataFrame) -> None:
        self._store = store
        self._batch = batch
        self._city_list = city_list
        self._before = read_star_snapshot(store, batch)

    def write(self) -> None:
        """Write the batch's rows to every star table and log changes to the denormalized order lines."""
        batch_customers = cleaning.standardize_customers(
            self._landed("shop_customers"), self._city_list
        )
        batch_products = cleaning.standardize_products(self._landed("shop_products"))
        customer_upserts, product_upserts = self._together(
            lambda: stage(
                self._winners("dim_customer", "customer_id", batch_customers),
                "new_customers",
            ),
            lambda: self._add(
                "dim_product",
                self._winners("dim_product", "product_id", batch_products),
            ),
        )
        affected_order_filter, raw_tables = self._reach(
            customer_upserts, product_upserts
        )
        customer_ids = union_all(
            df.select("customer_id")
            for df in (raw_tables["shop_orders"], customer_upserts)
        )
        old_customers, old_facts = self._together(
            lambda: stage(
                _build_key_filter(customer_ids, "customer_id")(
                    self._before["dim_customer"]
                ),
                "old_customers",
            ),
            lambda: stage(affected_order_filter(self._before[FACT_TABLE]), "old_facts"),
        )
        customers = stage(
            first_per_key(
                union_all([old_customers, customer_upserts]), ["customer_id"]
            ),
            "customers",
        )
        clean_tables = self._clean(
            raw_tables, customers, old_facts, affected_order_filter
        )
        new_facts = stage(
            fact_sales(clean_tables | self._extend_dimensions(clean_tables)), "facts"
        )
        customers = _apply_spending_delta(
            customers, old_customers, old_facts, new_facts
        )
        updated_dims = {
            table: self._after(table) for table in DIMENSIONS if table != "dim_customer"
        }
        changes = _diff_lines(
            self._before | {"dim_customer": old_customers, FACT_TABLE: old_facts},
            updated_dims
            | {
                "dim_customer": clean_tables["shop_customers"],
                FACT_TABLE: with_order_year(new_facts),
            },
        )
        self._together(
            lambda: self._add(
                "dim_customer",
                _find_new_versions("dim_customer", old_customers, customers),
            ),
            lambda: self._add(
                FACT_TABLE, _find_new_versions(FACT_TABLE, old_facts, new_facts)
            ),
            lambda: self._store.write(
                LINE_CHANGES, self._batch, changes, "order_item_id"
            ),
        )

    def _winners(
        self, table: str, natural_key: str, candidates: DataFrame
    ) -> DataFrame:
        """Return the customers or products to upsert: those that are new or precede the stored row in the feed."""
        surrogate_key = _key_column(table)
        existing = _build_key_filter(candidates, natural_key)(self._before[table])
        existing_versions = project(
            existing,
            natural_key,
            surrogate_key,
            held_row_no="row_no",
            replaces="batch_no",
        )
        upserts = candidates.join(existing_versions, natural_key, "left").filter(
            "held_row_no IS NULL OR row_no < held_row_no"
        )
        upserts = with_columns(
            upserts,
            **{surrogate_key: f"coalesce({surrogate_key}, row_no)"},
            **dimensions.OPEN_VERSION,
        )
        return upserts.select(
            *(name for name in STORED_SCHEMAS[table] if name in upserts.columns)
        )

    def _reach(
        self, customers: DataFrame, products: DataFrame
    ) -> tuple[Callable[[DataFrame], DataFrame], dict[str, DataFrame]]:
        """Return a filter for the orders the batch can affect, and the raw rows needed to recompute their lines.

        These are the orders referenced by the batch, the orders of its customers and products, and any that
        share a line or return ID with one of those. The first batch has no history, so it needs no filtering.
        """
        raw_tables = {
            table: self._store.read(table, range(self._batch + 1))
            for table in _ORDER_TABLES
        }
        if self._batch == 0:
            return lambda df: df, raw_tables

        def find_dedup_candidates(
            order_filter: Callable[[DataFrame], DataFrame],
        ) -> dict[str, DataFrame]:
            def find_rows_sharing_primary_key(table: str) -> DataFrame:
                ids = stage(
                    order_filter(raw_tables[table]).select(get_primary_key(table)),
                    "contested_ids",
                )
                return stage(
                    _build_key_filter(ids, get_primary_key(table))(raw_tables[table]),
                    "rivals",
                )

            return run_for_each(
                self._store.spark,
                _CROSS_ORDER_DEDUP_TABLES,
                find_rows_sharing_primary_key,
            )

        product_filter = _build_key_filter(products, "product_id")
        referenced_ids = _order_ids(
            *map(self._landed, _ORDER_TABLES),
            _build_key_filter(customers, "customer_id")(raw_tables["shop_orders"]),
            *(product_filter(raw_tables[table]) for table in _CROSS_ORDER_DEDUP_TABLES),
        )
        affected_ids = _order_ids(
            referenced_ids,
            *find_dedup_candidates(
                _build_key_filter(referenced_ids, "order_id")
            ).values(),
        )
        affected_order_filter = _build_key_filter(affected_ids, "order_id")
        dedup_candidates = find_dedup_candidates(affected_order_filter)
        headers = _build_key_filter(
            _order_ids(affected_ids, *dedup_candidates.values()), "order_id"
        )(raw_tables["shop_orders"])
        filtered_tables = {
            table: affected_order_filter(df) for table, df in raw_tables.items()
        }
        return affected_order_filter, filtered_tables | dedup_candidates | {
            "shop_orders": stage(headers, "order_headers")
        }

    def _clean(
        self,
        raw_tables: Mapping[str, DataFrame],
        customers: DataFrame,
        old_facts: DataFrame,
        affected_order_filter: Callable[[DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        """Build the cleaned tables that `fact_sales` needs for the affected orders."""
        orders = stage(
            cleaning.clean_orders(raw_tables["shop_orders"], customers), "orders"
        )
        order_ids = orders.select("order_id")
        products = self._after("dim_product").select("product_id", "product_key")
        flagged_orders = flag_returned(
            orders.select("order_id", *cleaning.ORDER_ATTRIBUTES),
            raw_tables["shop_returns"],
        )
        lines = affected_order_filter(
            cleaning.clean_order_items(
                raw_tables["shop_order_items"], flagged_orders, products
            )
        )
        lines = lines.join(
            old_facts.select("order_item_id", "sales_key"), "order_item_id", "left"
        )
        child_tables = {
            "shop_order_items": with_columns(
                lines, sales_key="coalesce(sales_key, row_no)"
            ),
            "shop_payments": cleaning.clean_payments(
                raw_tables["shop_payments"], order_ids
            ).drop("payment_date"),
            "shop_deliveries": cleaning.clean_deliveries(
                raw_tables["shop_deliveries"], orders, self._city_list
            ),
            "shop_returns": cleaning.get_valid_returns(
                raw_tables["shop_returns"], order_ids, products
            ).drop("return_date"),
        }
        staged = run_for_each(
            self._store.spark,
            child_tables,
            lambda table: stage(child_tables[table], table),
        )
        return staged | {"shop_orders": orders, "shop_customers": customers}

    def _extend_dimensions(
        self, clean_tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Append new members to the date, region, payment and delivery dimensions, and return those dimensions."""
        batch_members = {
            "dim_region": dimensions.distinct_locations(
                clean_tables["shop_customers"], clean_tables["shop_deliveries"]
            ),
            "dim_payment": dimensions.distinct_payment_types(
                clean_tables["shop_payments"]
            ),
            "dim_delivery": dimensions.distinct_delivery_types(
                clean_tables["shop_deliveries"]
            ),
        }

        def append_new_members(table: str) -> DataFrame:
            key = _key_column(table)
            existing = self._before[table]
            if table == "dim_date":
                dates = union_all(
                    [
                        clean_tables["shop_orders"].select("order_date"),
                        project(existing, order_date="full_date"),
                    ]
                )
                inserts = (
                    existing
                    if dates.isEmpty()
                    else dimensions.dim_date(dates).join(existing, key, "left_anti")
                )
            else:
                new_members = batch_members[table].join(
                    existing, batch_members[table].columns, "left_anti"
                )
                inserts = with_columns(
                    add_sequential_id(new_members, new_members.columns, key),
                    **{key: f"{key} + {existing.count():d}"},
                )
            self._add(table, inserts)
            return self._after(table)

        return run_for_each(
            self._store.spark, ["dim_date", *batch_members], append_new_members
        )

    def _landed(self, table: str) -> DataFrame:
        return self._store.read(table, [self._batch])

    def _after(self, table: str) -> DataFrame:
        return _read_table_snapshot(self._store, table, self._batch + 1)

    def _add(self, table: str, df: DataFrame) -> DataFrame:
        """Write the batch's rows, sorted by the lookup key for later batches (the column after the surrogate key)."""
        return self._store.write(
            table, self._batch, df, sorted_by=list(STAR_SCHEMAS[table])[1]
        )

    def _together(self, *actions: Callable[[], DataFrame]) -> list[DataFrame]:
        return list(
            run_concurrently(
                self._store.spark, {str(i): action for i, action in enumerate(actions)}
            ).values()
        )


def _build_key_filter(
    keys_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    return build_key_filter(keys_df, column, _BLOOM_FILTER_WORDS)


def _key_column(table: str) -> str:
    return next(iter(STAR_SCHEMAS[table]))


def _read_table_snapshot(
    store: BatchedTables, table: str, num_batches: int
) -> DataFrame:
    df = store.read(table, range(num_batches))
    if table not in _VERSIONED_SCHEMAS:
        return df
    incremental_df = store.read(table, range(1, num_batches))
    superseded = project(
        incremental_df.filter("replaces IS NOT NULL"),
        _key_column(table),
        batch_no="replaces",
    )
    return df.join(superseded, superseded.columns, "left_anti").select(
        *_VERSIONED_SCHEMAS[table], "batch_no"
    )


def _order_ids(*dfs: DataFrame) -> DataFrame:
    return stage(
        distinct_keys(union_all(df.select("order_id") for df in dfs), "order_id"),
        "order_ids",
    )


def _apply_spending_delta(
    customers: DataFrame,
    old_customers: DataFrame,
    old_facts: DataFrame,
    new_facts: DataFrame,
) -> DataFrame:
    """Adjust each customer's spending by the net change in the affected orders, without reading their other orders."""
    amounts = (
        (old_customers, "spending"),
        (old_facts.filter(IS_SOLD), "-total_amount"),
        (new_facts.filter(IS_SOLD), "total_amount"),
    )
    signed_amounts = union_all(
        project(df, "customer_key", amount=amount_expr) for df, amount_expr in amounts
    )
    customer_totals = customers.join(
        aggregate(signed_amounts, ["customer_key"], spent="sum(amount)"),
        "customer_key",
        "left",
    )
    return with_columns(
        customer_totals,
        spending=to_total_amount("spent"),
        segment_client=revenue_segment("spent"),
    )


def _find_new_versions(table: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    key = _key_column(table)
    row_struct = f"struct({', '.join(_VERSIONED_SCHEMAS[table])})"
    existing_versions = project(old_df, key, held=row_struct, replaces="batch_no")
    return (
        new_df.select(*_VERSIONED_SCHEMAS[table])
        .join(existing_versions, key, "left")
        .filter(f"NOT (held <=> {row_struct})")
    )


def _diff_lines(
    old_star: dict[str, DataFrame], new_star: dict[str, DataFrame]
) -> DataFrame:
    """Return the old and new digests of each changed denormalized line, ignoring customer segment changes."""
    compared_columns = [name for name in LINE_COLUMNS if name != "segment_client"]
    digest_expr = "sha2(to_json(struct(*)), 256)"
    old_digests = project(
        WarehouseSales(old_star).rows(*compared_columns),
        "order_item_id",
        old_digest=digest_expr,
    )
    new_digests = project(
        WarehouseSales(new_star).rows(*compared_columns),
        "order_item_id",
        new_digest=digest_expr,
    )
    return old_digests.join(new_digests, "order_item_id", "full").filter(
        "NOT (old_digest <=> new_digest)"
    )
