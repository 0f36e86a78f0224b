"""Clean and deduplicate the seven shop tables.

Every `clean_*` result retains `row_no` and one flag per correction, which are used to build the issue log.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from starloom.concurrency import LazyTables
from starloom.functions.dates import parse_date
from starloom.functions.numbers import round_money
from starloom.functions.people import age_band, age_in_years
from starloom.functions.sql import literal
from starloom.functions.text import (
    empty_to_null,
    fold,
    standardize_term,
    trim_or_default,
)
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import (
    distinct_keys,
    skew_aware_join,
    join_with_match_flag,
    flag_bloom_matches,
)
from starloom.operators.places import standardize_locations
from starloom.operators.ranking import exact_median
from starloom.plans.policy import AS_OF
from starloom.plans.shop import rules
from starloom.plans.shop.lines import flag_returned
from starloom.sources.feed import SHOP_SCHEMAS, Feed

CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "city",
    "region",
    "registration_date",
    "gender",
    "birth_date",
    "age_group",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category", "brand", "supplier")
PRODUCT_COLUMNS = ("product_id", *PRODUCT_ATTRIBUTES, "price", "created_at")
ORDER_ATTRIBUTES = ("customer_id", "order_date", "order_status")
ORDER_COLUMNS = ("order_id", *ORDER_ATTRIBUTES, "source_total_amount")
ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_rate",
)
PAYMENT_COLUMNS = (
    "order_id",
    "payment_id",
    "payment_method",
    "payment_status",
    "payment_date",
    "amount_paid",
)
DELIVERY_COLUMNS = (
    "order_id",
    "delivery_id",
    "delivery_city",
    "delivery_region",
    "delivery_status",
    "shipping_company",
    "shipped_date",
    "delivered_date",
    "delivery_delay_days",
)
RETURN_COLUMNS = (
    "order_id",
    "product_id",
    "return_id",
    "return_reason",
    "return_date",
    "refund_amount",
)


def row_content_exprs(table: str) -> dict[str, str]:
    """Return the column expressions used to detect exact duplicates, treating empty strings as null."""
    return {
        name: empty_to_null(name) if data_type == "string" else name
        for name, data_type in SHOP_SCHEMAS[table].items()
        if name not in ("row_no", "landed_at")
    }


def standardize_customers(
    raw_df: DataFrame, city_lookup: DataFrame | None, as_of: date = AS_OF
) -> DataFrame:
    """Standardize each customer's first row and add an age group. Without `city_lookup`, locations are unchanged."""
    customers = rules.CUSTOMER_RULES.survivors(raw_df.drop("landed_at"))
    if city_lookup is not None:
        customers = standardize_locations(customers, city_lookup)
    typed_df = with_columns(
        customers,
        full_name=trim_or_default("full_name"),
        email=fold("email"),
        phone=trim_or_default("phone"),
        registration_date=parse_date("registration_date"),
        gender=standardize_term("gender", rules.GENDERS, "'Unknown'"),
        birth_date=parse_date("birth_date"),
    )
    return with_columns(
        typed_df,
        age_group=age_band(age_in_years("birth_date", as_of), rules.AGE_GROUPS),
    )


def clean_customers(
    raw_df: DataFrame, city_lookup: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return one cleaned row per customer. When customers share an email, only the first keeps it."""
    usable_email_expr = rules.INVALID_EMAIL.repaired("email")
    emails = project(
        rules.CUSTOMER_RULES.survivors(raw_df),
        "row_no",
        "customer_id",
        email=fold("email"),
    )
    duplicate_emails = aggregate(
        project(emails, "row_no", usable_email=usable_email_expr),
        ["usable_email"],
        first_row_with_email="min(row_no)",
        holders="count(*)",
    ).filter("holders > 1")
    customers = with_columns(
        standardize_customers(raw_df, city_lookup, as_of),
        usable_email=usable_email_expr,
    )
    corrected_df = rules.CUSTOMER_RULES.correct(
        skew_aware_join(customers, duplicate_emails, "usable_email")
    )
    return corrected_df.drop(*duplicate_emails.columns)


def standardize_products(raw_df: DataFrame) -> DataFrame:
    """Return each product's first row, filling missing strings and dates with defaults."""
    return with_columns(
        rules.PRODUCT_RULES.survivors(raw_df.drop("landed_at")),
        product_name=trim_or_default(
            "product_name", "concat('Product ', string(product_id))"
        ),
        **{
            name: trim_or_default(name)
            for name in ("category", "sub_category", "brand", "supplier")
        },
        created_at=f"coalesce({parse_date('created_at')}, {literal(rules.FALLBACK_DATE)})",
    )


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return one row per product, imputing invalid prices with the category's median valid source price."""
    priced_products = project(
        raw_df.filter(f"NOT {rules.is_bad_price('price')}"),
        **row_content_exprs("shop_products"),
    ).distinct()
    prices = project(priced_products, "price", category="coalesce(category, 'Unknown')")
    medians = exact_median(prices, ["category"], "price", "median_price")
    return rules.PRODUCT_RULES.correct(
        skew_aware_join(standardize_products(raw_df), medians, "category")
    ).drop("median_price")


def prepare_orders(raw_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Parse all order rows and add `known_customer` for validation. `customers` must have one row per id."""
    typed_df = project(
        raw_df,
        "* EXCEPT (order_date, order_status, total_amount)",
        order_date=parse_date("order_date"),
        order_status=standardize_term(
            "order_status", rules.ORDER_STATUSES, "'unknown'"
        ),
        source_total_amount="coalesce(total_amount, 0BD)",
    )
    return join_with_match_flag(
        typed_df, customers.select("customer_id"), "customer_id", "known_customer"
    )


def clean_orders(raw_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's first row with a known customer and a parseable date."""
    return rules.ORDER_RULES.clean(
        prepare_orders(raw_df.drop("landed_at"), customers)
    ).drop("known_customer")


def join_parents(
    df: DataFrame, orders: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Join each row to its order and, optionally, its product, adding a match flag for each."""
    if products is not None:
        df = join_with_match_flag(df, products, "product_id", "known_product")
    return join_with_match_flag(df, orders, "order_id", "known_order")


def clean_order_items(
    raw_df: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first valid row of each order line, with its `total_amount`.

    Extra columns in `orders` and `products` are passed through to avoid a second join.
    """
    return _correct_and_price_items(
        rules.ITEM_RULES.survivors(
            join_parents(raw_df.drop("landed_at"), orders, products)
        )
    )


def clean_order_items_by_ids(
    raw_df: DataFrame, order_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Return the same rows as `clean_order_items`, given staged parent tables that contain only ids.

    Duplicate line ids and orphaned foreign keys are detected from the id columns alone. Only rows that
    may be affected are shuffled for the parent joins and deduplication.
    """
    suspect_keys = {
        "order_item_id": aggregate(raw_df, ["order_item_id"], copies="count(*)").filter(
            "copies > 1"
        )
    }
    for key, parent_ids in (("order_id", order_ids), ("product_id", product_ids)):
        suspect_keys[key] = (
            raw_df.select(key).distinct().join(parent_ids, key, "left_anti")
        )
    flagged_df = raw_df.drop("landed_at")
    flag_columns = [f"doubtful_{key}" for key in suspect_keys]
    for key, flag_column in zip(suspect_keys, flag_columns):
        flagged_df = flag_bloom_matches(flagged_df, suspect_keys[key], key, flag_column)
    needs_validation = f"coalesce({', '.join(flag_columns)}, false)"
    validated_df = rules.ITEM_RULES.survivors(
        join_parents(flagged_df.filter(needs_validation), order_ids, product_ids)
    )
    unflagged_df = with_columns(
        flagged_df.filter(f"NOT {needs_validation}"),
        known_order="true",
        known_product="true",
    )
    return _correct_and_price_items(
        validated_df.unionByName(unflagged_df.filter(rules.ITEM_RULES.is_valid)).drop(
            *flag_columns
        )
    )


def _correct_and_price_items(valid_items: DataFrame) -> DataFrame:
    lines = with_columns(
        valid_items.drop("known_order", "known_product"),
        discount_rate="coalesce(discount_rate, 0BD)",
    )
    return with_columns(
        rules.ITEM_RULES.correct(lines),
        total_amount=round_money("quantity * unit_price * (1 - discount_rate)"),
    )


def payment_status(status_expr: str) -> str:
    """Return a SQL expression for the canonical payment status, or 'unknown' for unrecognized values."""
    return standardize_term(status_expr, rules.PAYMENT_STATUSES, "'unknown'")


def deduplicate_payments(raw_df: DataFrame) -> DataFrame:
    """Return the first payment per order id with corrections applied, without checking that the order exists."""
    payments = with_columns(
        first_per_key(
            raw_df.drop("landed_at").filter("order_id IS NOT NULL"), ["order_id"]
        ),
        payment_method=standardize_term(
            "payment_method", rules.PAYMENT_METHODS, trim_or_default("payment_method")
        ),
        payment_status=payment_status("payment_status"),
        payment_date=parse_date("payment_date"),
        amount_paid="coalesce(amount_paid, 0BD)",
    )
    return rules.PAYMENT_RULES.correct(payments)


def clean_payments(raw_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first payment for each cleaned order."""
    return deduplicate_payments(raw_df).join(orders, "order_id", "left_semi")


def deduplicate_deliveries(
    raw_df: DataFrame, city_lookup: DataFrame | None
) -> DataFrame:
    """Return the first delivery per order id, standardized. Without `city_lookup`, locations are unchanged."""
    deliveries = first_per_key(
        raw_df.drop("landed_at").filter("order_id IS NOT NULL"), ["order_id"]
    )
    if city_lookup is not None:
        deliveries = standardize_locations(
            deliveries, city_lookup, "delivery_city", "delivery_region"
        )
    return with_columns(
        deliveries,
        delivery_status=standardize_term(
            "delivery_status", rules.DELIVERY_STATUSES, "'unknown'"
        ),
        shipping_company=trim_or_default("shipping_company"),
        shipped_date=parse_date("shipped_date"),
        delivered_date=parse_date("delivered_date"),
    )


def repair_delivery_dates(deliveries: DataFrame) -> DataFrame:
    """Repair the dates of shipments that carry their `order_date`, and add `delivery_delay_days`."""
    return with_columns(
        rules.DELIVERY_RULES.correct(deliveries),
        delivery_delay_days="datediff(delivered_date, order_date)",
    )


def clean_deliveries(
    raw_df: DataFrame, orders: DataFrame, city_lookup: DataFrame
) -> DataFrame:
    """Return the first delivery for each cleaned order, with its `order_date`."""
    return repair_delivery_dates(
        deduplicate_deliveries(raw_df, city_lookup).join(
            orders.select("order_id", "order_date"), "order_id"
        )
    )


def get_valid_returns(
    raw_df: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep the first valid row for each return id."""
    typed_df = with_columns(
        rules.RETURN_RULES.survivors(
            join_parents(raw_df.drop("landed_at"), orders, products)
        ),
        return_reason=trim_or_default("return_reason"),
        return_date=parse_date("return_date"),
        refund_amount="coalesce(refund_amount, 0BD)",
    )
    return rules.RETURN_RULES.correct(typed_df).drop("known_order", "known_product")


def get_latest_returns(valid_returns: DataFrame) -> DataFrame:
    """Keep the last valid return, in source order, for each order and product."""
    return last_per_key(valid_returns, ["order_id", "product_id"])


class CleanShopTables(LazyTables):
    """Lazily cleaned shop tables, keyed by table name. The returns table includes all valid returns.

    `materialize(df, table)` is applied to each cleaned table before it is read. Jobs that read the
    tables repeatedly pass a staging function. With `flag_returns`, order lines get `has_return`.
    With `bare_lines`, order lines omit the order attributes and `has_return` may include false positives.
    """

    def __init__(
        self,
        feed: Feed,
        materialize: Callable[[DataFrame, str], DataFrame] | None = None,
        as_of: date = AS_OF,
        flag_returns: bool = False,
        bare_lines: bool = False,
    ) -> None:
        super().__init__(
            feed.spark,
            lambda table: (
                materialize(self._clean(table), table)
                if materialize
                else self._clean(table)
            ),
        )
        self.feed = feed
        self._is_staged = materialize is not None
        self._as_of = as_of
        self._flag_returns = flag_returns
        self._bare_lines = bare_lines

    def screen(
        self,
        table: str,
        raw_df: DataFrame,
        filter_by_keys: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add the columns required by the table's removal rules to its raw rows.

        `filter_by_keys` prefilters another table on the rules' key and must retain every key in `raw_df`.
        """
        match table:
            case "shop_orders":
                return prepare_orders(raw_df, self._customer_ids())
            case "shop_order_items" | "shop_returns":
                return join_parents(raw_df, self._order_ids(), self._product_ids())
            case "shop_payments" | "shop_deliveries":
                return join_parents(raw_df, filter_by_keys(self._order_ids()))
        return raw_df

    def _clean(self, table: str) -> DataFrame:
        raw_df = self.feed[table]
        match table:
            case "shop_customers":
                return clean_customers(raw_df, self.feed["ref_regions"], self._as_of)
            case "shop_products":
                return clean_products(raw_df)
            case "shop_orders":
                return clean_orders(raw_df, self._customer_ids())
            case "shop_order_items" if self._bare_lines:
                products = self._product_ids()
                lines = clean_order_items_by_ids(
                    raw_df, self._order_ids(), products.select("product_id")
                )
                lines = skew_aware_join(lines, products, "product_id")
                if self._flag_returns:
                    lines = flag_bloom_matches(
                        lines, self.feed["shop_returns"], "order_id", "has_return"
                    )
                return lines
            case "shop_order_items":
                orders = self["shop_orders"].select("order_id", *ORDER_ATTRIBUTES)
                if self._flag_returns:
                    orders = flag_returned(orders, self.feed["shop_returns"])
                return clean_order_items(raw_df, orders, self._product_ids())
            case "shop_payments":
                return clean_payments(raw_df, self._order_ids())
            case "shop_deliveries":
                return clean_deliveries(
                    raw_df, self["shop_orders"], self.feed["ref_regions"]
                )
            case "shop_returns":
                return get_valid_returns(
                    raw_df, self._order_ids_among(raw_df), self._product_ids()
                )
        raise KeyError(table)

    def _order_ids(self) -> DataFrame:
        return self["shop_orders"].select("order_id")

    def _order_ids_among(self, child_df: DataFrame) -> DataFrame:
        """Return cleaned order ids for a small child table. Without staging, only the referenced orders are cleaned."""
        if self._is_staged:
            return self._order_ids()
        referenced_orders = skew_aware_join(
            self.feed["shop_orders"],
            distinct_keys(child_df, "order_id"),
            "order_id",
            "left_semi",
        )
        return clean_orders(referenced_orders, self._customer_ids()).select("order_id")

    def _customer_ids(self) -> DataFrame:
        """Return distinct raw customer ids. Cleaning keeps every non-null id, so orders need not wait for it."""
        return distinct_keys(self.feed["shop_customers"], "customer_id")

    def _product_ids(self) -> DataFrame:
        """Return product ids, plus the surrogate key if one was staged, so it propagates to the order lines."""
        if self._is_staged:
            products = self["shop_products"]
            return products.select(
                *(
                    name
                    for name in ("product_id", "product_key")
                    if name in products.columns
                )
            )
        return distinct_keys(self.feed["shop_products"], "product_id")
