"""Dimensions of the shop star schema. Surrogate keys start at 1 and follow natural key order."""

from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.dates import date_key, in_periods, is_weekend, month_name
from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, literal_table, project
from starloom.operators.history import OPEN_END_DATE
from starloom.operators.numbering import add_sequential_id
from starloom.plans.policy import COUNTRY, RAMADAN
from starloom.plans.shop.lines import UNKNOWN_DELIVERY, UNKNOWN_PAYMENT
from starloom.plans.shop.schema import STAR_SCHEMAS
from starloom.sources.feed import texts

# The shop flags Ramadan for 2026 only.
FLAGGED_RAMADAN_PERIODS = (RAMADAN[2026],)

# Date dimension range used when there are no orders.
DEFAULT_CALENDAR_RANGE = (date(2025, 1, 1), date(2026, 5, 25))

# Each customer and product is stored as a single current, open-ended version.
OPEN_VERSION = {
    "date_debut": literal(date(2025, 1, 1)),
    "date_fin": literal(OPEN_END_DATE),
    "est_actif": "1",
}

CARRIER_TYPE = "Transporteur partenaire"


def ramadan_flag(date_expr: str) -> str:
    """Return a SQL expression that is 1 for dates in a flagged Ramadan period and 0 otherwise."""
    return f"int({in_periods(date_expr, FLAGGED_RAMADAN_PERIODS)})"


def dim_customer(keyed_customers: DataFrame) -> DataFrame:
    """Build the dimension from cleaned customers with `customer_key` and `segment_client`, including non-buyers."""
    return with_columns(keyed_customers, **OPEN_VERSION).select(
        *STAR_SCHEMAS["dim_customer"]
    )


def dim_product(keyed_products: DataFrame) -> DataFrame:
    """Build the dimension from cleaned products with `product_key`, including unsold products."""
    return with_columns(keyed_products, **OPEN_VERSION).select(
        *STAR_SCHEMAS["dim_product"]
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first to the last order date."""
    default_start, default_end = map(literal, DEFAULT_CALENDAR_RANGE)
    date_range = aggregate(
        orders,
        days=f"sequence(coalesce(min(order_date), {default_start}), coalesce(max(order_date), {default_end}))",
    )
    return project(
        project(date_range, full_date="explode(days)"),
        date_key=date_key("full_date"),
        full_date="full_date",
        day="day(full_date)",
        month="month(full_date)",
        month_name=month_name("full_date"),
        quarter="quarter(full_date)",
        year="year(full_date)",
        is_weekend=f"int({is_weekend('full_date')})",
        is_ramadan=ramadan_flag("full_date"),
    )


def distinct_locations(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return distinct customer and delivery locations, plus the unknown member."""
    delivery_locations = project(
        deliveries, city="delivery_city", region="delivery_region"
    )
    locations = customers.select("city", "region").unionByName(delivery_locations)
    return with_columns(
        _distinct_with_default_member(
            locations, {"city": "Unknown", "region": "Unknown"}
        ),
        country=literal(COUNTRY),
    )


def distinct_payment_types(payments: DataFrame) -> DataFrame:
    """Return distinct method and status pairs, plus the default member for orders without a payment."""
    return _distinct_with_default_member(payments, UNKNOWN_PAYMENT)


def distinct_delivery_types(deliveries: DataFrame) -> DataFrame:
    """Return distinct status, carrier and location combinations, plus the default member for unshipped orders."""
    return _distinct_with_default_member(deliveries, UNKNOWN_DELIVERY)


def dim_region(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the region dimension by assigning surrogate keys to `distinct_locations`."""
    return add_sequential_id(
        distinct_locations(customers, deliveries), ["city", "region"], "region_key"
    )


def dim_payment(payments: DataFrame) -> DataFrame:
    """Build the payment dimension by assigning surrogate keys to `distinct_payment_types`."""
    return add_sequential_id(
        distinct_payment_types(payments), list(UNKNOWN_PAYMENT), "payment_key"
    )


def dim_delivery(deliveries: DataFrame) -> DataFrame:
    """Build the delivery dimension by assigning surrogate keys to `distinct_delivery_types`."""
    return add_sequential_id(
        distinct_delivery_types(deliveries), list(UNKNOWN_DELIVERY), "delivery_key"
    )


def dim_carrier(deliveries: DataFrame) -> DataFrame:
    """Build one row per carrier with the regions it serves, from cleaned deliveries or the delivery dimension."""
    carrier_regions = _distinct_with_default_member(
        deliveries,
        {
            name: UNKNOWN_DELIVERY[name]
            for name in ("shipping_company", "delivery_region")
        },
    )
    carriers = aggregate(
        project(carrier_regions, "delivery_region", nom_livreur="shipping_company"),
        ["nom_livreur"],
        type_transport=literal(CARRIER_TYPE),
        zone_couverture="array_join(sort_array(collect_list(delivery_region)), ', ')",
    )
    return add_sequential_id(carriers, ["nom_livreur"], "id_livreur")


def _distinct_with_default_member(
    df: DataFrame, default_member: dict[str, str]
) -> DataFrame:
    """Select the default member's columns, append the member as a row and deduplicate."""
    default_df = literal_table(
        df.sparkSession, texts(*default_member), [list(default_member.values())]
    )
    return df.select(*default_member).unionByName(default_df).distinct()
