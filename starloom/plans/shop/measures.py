"""Catalog of the columns, dimensions and measures available for querying shop order lines."""

from starloom.functions.dates import is_weekend, month_label, month_name, quarter_label
from starloom.functions.numbers import MONEY_TYPE, ratio
from starloom.functions.sql import literal
from starloom.operators.measures import MeasureCatalog, RatioMeasure, AggregateMeasure
from starloom.plans.policy import COUNTRY, LATE_AFTER_DAYS, VAT_FACTOR

# Columns of an order line denormalized with its six dimensions. `city` and `region` are the delivery location.
LINE_COLUMNS = (
    *("order_item_id", "order_id", "order_date", "is_ramadan", "order_status"),
    *(
        "customer_id",
        "full_name",
        "gender",
        "age_group",
        "segment_client",
        "customer_city",
        "customer_region",
    ),
    *("product_id", "product_name", "category", "sub_category", "brand", "supplier"),
    *(
        "city",
        "region",
        "payment_method",
        "payment_status",
        "delivery_status",
        "shipping_company",
    ),
    *("quantity", "unit_price", "discount_rate", "total_amount", "amount_paid"),
    *("is_returned", "refund_amount", "return_reason", "delivery_delay_days"),
)

SHOP_CATALOG = MeasureCatalog(
    columns=LINE_COLUMNS,
    dimensions={
        "year": "year(order_date)",
        "quarter": "quarter(order_date)",
        "month": "month(order_date)",
        "month_start": "trunc(order_date, 'MONTH')",
        "month_name": month_name("order_date"),
        "month_label": month_label("order_date"),
        "quarter_label": quarter_label("order_date"),
        "is_weekend": f"int({is_weekend('order_date')})",
        "periode": "IF(is_ramadan = 1, 'Ramadan', 'Hors Ramadan')",
        "country": literal(COUNTRY),
    },
    measures={
        "line_count": AggregateMeasure("count(*)"),
        "revenue": AggregateMeasure("sum(total_amount)", MONEY_TYPE),
        "ramadan_revenue": AggregateMeasure(
            "sum(IF(is_ramadan = 1, total_amount, NULL))", MONEY_TYPE
        ),
        "quantity_sold": AggregateMeasure("sum(quantity)"),
        "paid": AggregateMeasure("sum(amount_paid)", MONEY_TYPE),
        "refunds": AggregateMeasure("sum(refund_amount)", MONEY_TYPE),
        "list_value": AggregateMeasure("sum(quantity * unit_price)", MONEY_TYPE),
        "discounts": AggregateMeasure(
            "sum(quantity * unit_price - total_amount)", MONEY_TYPE
        ),
        "returned_lines": AggregateMeasure("count_if(is_returned = 1)"),
        "failed_lines": AggregateMeasure("count_if(delivery_status = 'failed')"),
        "late_lines": AggregateMeasure(
            f"count_if(delivery_status = 'failed' OR delivery_delay_days > {LATE_AFTER_DAYS})"
        ),
        "timed_lines": AggregateMeasure("count(delivery_delay_days)"),
        "waiting_days": AggregateMeasure("sum(delivery_delay_days)"),
        "order_count": AggregateMeasure("count(DISTINCT order_id)", additive=False),
        "buyer_count": AggregateMeasure("count(DISTINCT customer_id)", additive=False),
        "customer_count": AggregateMeasure(
            "count(DISTINCT customer_id)", additive=False
        ),
        "day_count": AggregateMeasure("count(DISTINCT order_date)", additive=False),
        "revenue_before_tax": AggregateMeasure(
            ratio("sum(total_amount)", literal(VAT_FACTOR)), MONEY_TYPE, additive=False
        ),
        "basket": RatioMeasure("revenue", "order_count"),
        "line_mean": RatioMeasure("revenue", "line_count"),
        "daily_revenue": RatioMeasure("revenue", "day_count"),
        "avg_delay_days": RatioMeasure("waiting_days", "timed_lines"),
        "return_pct": RatioMeasure("returned_lines", "line_count", 100),
        "failure_pct": RatioMeasure("failed_lines", "line_count", 100),
        "late_pct": RatioMeasure("late_lines", "line_count", 100),
        "discount_pct": RatioMeasure("discounts", "list_value", 100),
    },
)
