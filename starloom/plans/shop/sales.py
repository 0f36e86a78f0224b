"""Sales views for shop reports, backed by either the raw feed or a loaded warehouse.

Both return the same results. A single query is cheaper against the feed, which cleans only the tables
it needs and generates no surrogate keys. Running many queries is cheaper against a warehouse.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame

from starloom.concurrency import run_concurrently
from starloom.operators.frames import aggregate, with_columns, project, union_all
from starloom.operators.joins import distinct_keys, skew_aware_join
from starloom.operators.measures import FactView, Names, to_alias_map
from starloom.plans.shop import cleaning
from starloom.plans.shop.cleaning import (
    ORDER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    CleanShopTables,
)
from starloom.plans.shop.dimensions import ramadan_flag
from starloom.plans.shop.lines import (
    attach_returns,
    flag_returned,
    allocate_payment,
    with_delivery,
    with_payment,
    with_segment,
    with_order_totals,
)
from starloom.plans.shop.measures import SHOP_CATALOG
from starloom.plans.shop.schema import FACT_TABLE, FACT_PARTITION
from starloom.sources.feed import Feed
from starloom.sources.scratch import stage
from starloom.sources.warehouse import Warehouse


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# Maps order line columns to their source columns in the customer table.
_CUSTOMER_ATTRIBUTES = {
    **_identity_mapping("full_name", "gender", "age_group"),
    "customer_city": "city",
    "customer_region": "region",
}
_LOCATION_COLUMNS = {"city", "region"}
_PAYMENT_COLUMNS = {"payment_method", "payment_status", "amount_paid"}
_DELIVERY_COLUMNS = {
    *_LOCATION_COLUMNS,
    "delivery_status",
    "shipping_company",
    "delivery_delay_days",
}
_RETURN_COLUMNS = {"is_returned", "refund_amount", "return_reason"}
# Columns that depend on other lines of the same order or customer, and the inputs needed to compute them.
_CROSS_LINE_COLUMNS = {*_RETURN_COLUMNS, "amount_paid", "segment_client"}
_CROSS_LINE_INPUT_COLUMNS = {
    "order_item_id",
    "order_id",
    "product_id",
    *ORDER_ATTRIBUTES,
    "total_amount",
    "has_return",
}
_CUSTOMER_COLUMNS = {
    **_identity_mapping("customer_id", "segment_client"),
    **_CUSTOMER_ATTRIBUTES,
}


class Sales(FactView):
    """Base view over order lines and the related customers and orders."""

    catalog = SHOP_CATALOG

    @abstractmethod
    def customers(self, *columns: str) -> DataFrame:
        """Return `customer_id` and the given dimension columns for all customers, with or without purchases."""

    @abstractmethod
    def last_order_day(self) -> DataFrame:
        """Return one row with `last_day`, the latest date of any cleaned order, with or without lines."""

    def rows_on(self, date_predicate: str, *columns: str) -> DataFrame:
        """Like `rows`, but return only lines whose `order_date` satisfies the SQL condition `date_predicate`."""
        return (
            self.rows(*dict.fromkeys(("order_date", *columns)))
            .filter(date_predicate)
            .select(*columns)
        )

    def summarize(
        self, measures: Names, by: Names = (), where: str = "true"
    ) -> DataFrame:
        """Aggregate the given measures.

        If `by` and `where` use only customer attributes, `customer_count` includes customers with no purchases.
        """
        measures, group_columns = to_alias_map(measures), list(to_alias_map(by))
        count_measures = {
            alias: name for alias, name in measures.items() if name == "customer_count"
        }
        if (
            not count_measures
            or not self.catalog.columns_for(count_measures, by, where)
            <= _CUSTOMER_COLUMNS.keys()
        ):
            return super().summarize(measures, by, where)
        customer_counts = _Customers(self).summarize(count_measures, by, where)
        other_measures = {
            alias: name
            for alias, name in measures.items()
            if alias not in count_measures
        }
        if not other_measures:
            return customer_counts
        combined = union_all(
            [customer_counts, super().summarize(other_measures, by, where)]
        )
        return aggregate(
            combined, group_columns, **{alias: f"max({alias})" for alias in measures}
        )


class _Customers(FactView):
    """View over all customers, with attributes aliased to their order line column names."""

    catalog = SHOP_CATALOG

    def __init__(self, sales: Sales) -> None:
        self._sales = sales

    def rows(self, *columns: str) -> DataFrame:
        column_map = {name: _CUSTOMER_COLUMNS[name] for name in columns}
        return project(
            self._sales.customers(*set(column_map.values()) - {"customer_id"}),
            **column_map,
        )


class FeedSales(Sales):
    """Sales computed from the raw tables."""

    def __init__(self, feed: Feed) -> None:
        self._feed = feed
        self._clean = CleanShopTables(feed)
        self._staged_orders: DataFrame | None = None

    def rows(self, *columns: str) -> DataFrame:
        return self._lines(self._feed["shop_order_items"], set(columns)).select(
            *columns
        )

    def rows_on(self, date_predicate: str, *columns: str) -> DataFrame:
        """Return lines matching `date_predicate`, cleaning only the line IDs of matching orders where possible.

        All rows with those IDs are cleaned, because deduplication may keep an earlier row from another order.
        """
        if _CROSS_LINE_COLUMNS.intersection(columns):
            return super().rows_on(date_predicate, *columns)
        raw_lines = self._feed["shop_order_items"]
        matching_lines = skew_aware_join(
            raw_lines,
            self._stage_orders().filter(date_predicate),
            "order_id",
            "left_semi",
        )
        dedup_candidates = skew_aware_join(
            raw_lines,
            distinct_keys(matching_lines, "order_item_id"),
            "order_item_id",
            "left_semi",
        )
        return (
            self._lines(dedup_candidates, set(columns))
            .filter(date_predicate)
            .select(*columns)
        )

    def customers(self, *columns: str) -> DataFrame:
        city_list = (
            self._feed["ref_regions"] if _LOCATION_COLUMNS & set(columns) else None
        )
        customers = cleaning.standardize_customers(
            self._feed["shop_customers"], city_list
        )
        if "segment_client" in columns:
            customers = with_segment(
                customers, self.rows("customer_id", "order_status", "total_amount")
            )
        return customers.select("customer_id", *columns)

    def last_order_day(self) -> DataFrame:
        return aggregate(self._stage_orders(), last_day="max(order_date)")

    def _clean_orders(self) -> DataFrame:
        if self._staged_orders is not None:
            return self._staged_orders
        return self._clean["shop_orders"].select("order_id", *ORDER_ATTRIBUTES)

    def _stage_orders(self) -> DataFrame:
        """Clean and stage the orders once, for queries that read them multiple times."""
        if self._staged_orders is None:
            self._staged_orders = stage(self._clean_orders(), "orders")
        return self._staged_orders

    def _lines(self, raw_lines: DataFrame, columns: set[str]) -> DataFrame:
        if "amount_paid" in columns:
            lines = self._paid_lines(raw_lines, columns)
        else:
            orders = self._with_fulfilment(
                self._flagged(self._clean_orders(), columns), columns
            )
            lines = cleaning.clean_order_items(
                raw_lines, self._with_customer(orders, columns), self._products(columns)
            )
            if columns & _CROSS_LINE_COLUMNS:
                staged_lines, lines = self._compare_lines(lines, columns)
                lines = (
                    with_segment(lines, staged_lines)
                    if "segment_client" in columns
                    else lines
                )
        return with_columns(lines, is_ramadan=ramadan_flag("order_date"))

    def _paid_lines(self, raw_lines: DataFrame, columns: set[str]) -> DataFrame:
        """Return order lines with their allocated share of the order's payment.

        Allocation requires a second join to the orders, so order attributes are deferred until that join.
        """
        orders = self._stage_orders()
        order_ids = self._flagged(orders.select("order_id"), columns)
        staged_lines, lines = self._compare_lines(
            cleaning.clean_order_items(raw_lines, order_ids, self._products(set())),
            columns,
        )
        if "segment_client" in columns:
            order_totals = stage(
                with_order_totals(orders, staged_lines), "order_totals"
            )
            orders = self._with_customer(
                with_segment(order_totals, order_totals, "order_total"), columns
            )
        else:
            orders = with_order_totals(
                self._with_customer(orders, columns), staged_lines
            )
        if columns.intersection(PRODUCT_ATTRIBUTES):
            lines = skew_aware_join(lines, self._products(columns), "product_id")
        return allocate_payment(
            skew_aware_join(lines, self._with_fulfilment(orders, columns), "order_id")
        )

    def _flagged(self, orders: DataFrame, columns: set[str]) -> DataFrame:
        return (
            flag_returned(orders, self._feed["shop_returns"])
            if columns & _RETURN_COLUMNS
            else orders
        )

    def _with_fulfilment(self, orders: DataFrame, columns: set[str]) -> DataFrame:
        if columns & _PAYMENT_COLUMNS:
            orders = with_payment(
                orders, cleaning.deduplicate_payments(self._feed["shop_payments"])
            )
        if columns & _DELIVERY_COLUMNS:
            city_list = (
                self._feed["ref_regions"] if columns & _LOCATION_COLUMNS else None
            )
            deliveries = cleaning.deduplicate_deliveries(
                self._feed["shop_deliveries"], city_list
            )
            orders = with_delivery(orders, deliveries, "shipped_date", "delivered_date")
            orders = orders.withColumnsRenamed(
                {"delivery_city": "city", "delivery_region": "region"}
            )
        if "delivery_delay_days" in columns:
            orders = cleaning.repair_delivery_dates(orders)
        return orders

    def _with_customer(self, orders: DataFrame, columns: set[str]) -> DataFrame:
        if column_map := {
            name: source
            for name, source in _CUSTOMER_ATTRIBUTES.items()
            if name in columns
        }:
            orders = skew_aware_join(
                orders,
                project(
                    self.customers(*column_map.values()), "customer_id", **column_map
                ),
                "customer_id",
            )
        return orders

    def _products(self, columns: set[str]) -> DataFrame:
        if attributes := [name for name in PRODUCT_ATTRIBUTES if name in columns]:
            return cleaning.standardize_products(self._feed["shop_products"]).select(
                "product_id", *attributes
            )
        return distinct_keys(self._feed["shop_products"], "product_id")

    def _compare_lines(
        self, lines: DataFrame, columns: set[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Stage lines for per-order or per-customer calculations.

        Return the staged lines, and the same lines with returns joined if any return columns are requested.
        """
        required_columns = columns | _CROSS_LINE_INPUT_COLUMNS
        staging_tasks = {
            "lines": lambda: stage(
                lines.drop(*set(lines.columns) - required_columns), "lines"
            )
        }
        if columns & _RETURN_COLUMNS:
            staging_tasks["returns"] = lambda: stage(
                cleaning.get_latest_returns(self._clean["shop_returns"]), "returns"
            )
        staged = run_concurrently(self._feed.spark, staging_tasks)
        lines = staged["lines"]
        return lines, (
            attach_returns(lines, staged["returns"])
            if columns & _RETURN_COLUMNS
            else lines
        )


class WarehouseSales(Sales):
    """Sales read from a star schema, given as a warehouse or a dict of DataFrames keyed by table name."""

    # Per dimension: its join key and a mapping from order line columns to dimension columns.
    _DIMENSIONS = {
        "dim_region": ("region_key", _identity_mapping("city", "region")),
        "dim_payment": (
            "payment_key",
            _identity_mapping("payment_method", "payment_status"),
        ),
        "dim_delivery": (
            "delivery_key",
            _identity_mapping("delivery_status", "shipping_company"),
        ),
        "dim_product": (
            "product_key",
            _identity_mapping("product_id", *PRODUCT_ATTRIBUTES),
        ),
        "dim_customer": ("customer_key", _CUSTOMER_COLUMNS),
    }
    _GROWING = ("dim_product", "dim_customer")

    def __init__(self, star: Warehouse | dict[str, DataFrame]) -> None:
        self._tables = (
            star
            if isinstance(star, dict)
            else star.read_together((FACT_TABLE, "dim_date", *self._DIMENSIONS))
        )

    def rows(self, *columns: str) -> DataFrame:
        lines = self._tables[FACT_TABLE]
        if "order_date" in columns or "is_ramadan" in columns:
            # Including the year in the join key lets date filters prune fact table partitions.
            dates = self._tables["dim_date"].withColumnsRenamed(
                {"full_date": "order_date", "year": FACT_PARTITION}
            )
            lines = skew_aware_join(lines, dates, [FACT_PARTITION, "date_key"])
        projections = {
            table: {
                name: source for name, source in column_map.items() if name in columns
            }
            for table, (_, column_map) in self._DIMENSIONS.items()
        }
        # Dimensions that grow with the data need a shuffle join, so the one adding the most columns is joined last.
        for table in sorted(
            filter(projections.get, projections),
            key=lambda name: (name in self._GROWING, len(projections[name])),
        ):
            join_key = self._DIMENSIONS[table][0]
            lines = skew_aware_join(
                lines,
                project(self._tables[table], join_key, **projections[table]),
                join_key,
            )
        return lines.select(*columns)

    def customers(self, *columns: str) -> DataFrame:
        return self._tables["dim_customer"].select("customer_id", *columns)

    def last_order_day(self) -> DataFrame:
        return aggregate(self._tables["dim_date"], last_day="max(full_date)")
