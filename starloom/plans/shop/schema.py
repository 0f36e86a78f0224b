"""Table schemas for the shop warehouse, in load order."""

from starloom.sources.feed import texts

_OPEN_VERSION = {"date_debut": "date", "date_fin": "date", "est_actif": "int"}

STAR_SCHEMAS = {
    "dim_customer": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        **texts("full_name", "gender", "age_group", "city", "region", "segment_client"),
        "registration_date": "date",
        **_OPEN_VERSION,
    },
    "dim_product": {
        "product_key": "bigint",
        "product_id": "bigint",
        **texts("product_name", "category", "sub_category", "brand", "supplier"),
        **_OPEN_VERSION,
    },
    "dim_date": {
        "date_key": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "int",
        "is_ramadan": "int",
    },
    "dim_region": {"region_key": "bigint", **texts("city", "region", "country")},
    "dim_payment": {
        "payment_key": "bigint",
        **texts("payment_method", "payment_status"),
    },
    "dim_delivery": {
        "delivery_key": "bigint",
        **texts(
            "delivery_status", "shipping_company", "delivery_city", "delivery_region"
        ),
    },
    "quality_issues": {
        "table_name": "string",
        "row_no": "bigint",
        "issue_type": "string",
        "record_id": "bigint",
        **texts("action", "details"),
    },
    "fact_sales": {
        "sales_key": "bigint",
        "order_id": "bigint",
        "order_item_id": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "date_key": "int",
        "region_key": "bigint",
        "payment_key": "bigint",
        "delivery_key": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_rate": "decimal(5,4)",
        "total_amount": "decimal(18,2)",
        "amount_paid": "decimal(12,2)",
        "is_returned": "int",
        "refund_amount": "decimal(12,2)",
        "delivery_delay_days": "int",
        **texts("order_status", "return_reason"),
    },
}

FACT_TABLE = "fact_sales"
ISSUES_TABLE = "quality_issues"
DIMENSIONS = tuple(
    table for table in STAR_SCHEMAS if table not in (FACT_TABLE, ISSUES_TABLE)
)

# The fact table is partitioned by order year and sorted by date within each file.
FACT_PARTITION = "order_year"
