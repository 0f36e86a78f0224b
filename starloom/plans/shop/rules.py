"""Data quality rules and canonical value mappings for cleaning the shop tables."""

from datetime import date

from starloom.functions.people import is_plausible_email
from starloom.functions.sql import literal
from starloom.operators.rules import Rule, RuleSet

# Each canonical value maps to the match keys that normalize to it.
GENDERS = {"Male": ("m", "male", "homme"), "Female": ("f", "female", "femme")}
ORDER_STATUSES = {
    "completed": ("done", "ok", "completed", "livre"),
    "cancelled": ("cancel", "cancelled", "annule"),
    "pending": ("pending",),
    "returned": ("return", "returned"),
    "failed": ("failed", "ko"),
}
PAYMENT_STATUSES = {
    "paid": ("paid", "done", "ok"),
    "pending": ("pending",),
    "failed": ("failed", "ko"),
}
PAYMENT_METHODS = {
    name: (name.lower(),)
    for name in ("Cash on Delivery", "Credit Card", "Bank Transfer", "Wallet")
}
DELIVERY_STATUSES = {
    "delivered": ("livre", "delivered"),
    "in_transit": ("in transit",),
    "delayed": ("delayed",),
    "failed": ("failed", "ko"),
}

# Each age group maps to its inclusive upper bound.
AGE_GROUPS = {
    "Under 18": 17,
    "18-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55+": None,
}

# Validation thresholds and defaults for missing values.
MAX_PRICE = 50000
MAX_DISCOUNT = "0.8"
FALLBACK_PRICE = 100
FALLBACK_DATE = date(2025, 1, 1)
DEFAULT_DAYS_TO_SHIP = 1
DEFAULT_DAYS_IN_TRANSIT = 3


def is_bad_price(price: str) -> str:
    """Return a SQL predicate that is true when the price is null, non-positive or above `MAX_PRICE`."""
    return f"({price} IS NULL OR {price} <= 0 OR {price} > {MAX_PRICE})"


def _placeholder_email(prefix: str) -> str:
    return f"concat('{prefix}_email_', string(customer_id), '@shop.invalid')"


INVALID_EMAIL = Rule(
    "missing_or_invalid_email",
    f"NOT {is_plausible_email('email')}",
    "the email is missing or malformed and was replaced by a placeholder",
    {"email": _placeholder_email("unknown")},
)

CUSTOMER_RULES = RuleSet(
    key="customer_id",
    repeat="invalid_or_duplicate_customer_id",
    removals=(
        Rule(
            "invalid_or_duplicate_customer_id",
            "customer_id IS NULL",
            "customer_id is missing or repeated",
        ),
    ),
    corrections=(
        INVALID_EMAIL,
        Rule(
            "duplicate_email",
            "row_no > first_row_with_email",
            "an earlier customer has this email, so it was replaced by a placeholder",
            {"email": _placeholder_email("duplicate")},
        ),
        Rule("missing_city", "city = 'Unknown'", "the city is unknown"),
        Rule(
            "missing_region",
            "region = 'Unknown'",
            "the region is unknown and doesn't follow from the city",
        ),
        Rule(
            "invalid_registration_date",
            "registration_date IS NULL",
            f"the registration date is unreadable and was set to {FALLBACK_DATE}",
            {"registration_date": literal(FALLBACK_DATE)},
        ),
    ),
)

PRODUCT_RULES = RuleSet(
    key="product_id",
    repeat="invalid_or_duplicate_product_id",
    removals=(
        Rule(
            "invalid_or_duplicate_product_id",
            "product_id IS NULL",
            "product_id is missing or repeated",
        ),
    ),
    corrections=(
        Rule(
            "invalid_catalog_price",
            is_bad_price("price"),
            "the price is missing or implausible and was replaced by its category's median",
            {
                "price": f"CAST(coalesce(median_price, {FALLBACK_PRICE}) AS DECIMAL(10,2))"
            },
        ),
    ),
)

ORDER_RULES = RuleSet(
    key="order_id",
    repeat="duplicate_order",
    removals=(
        Rule(
            "duplicate_order",
            "order_id IS NULL",
            "order_id is missing or was already kept",
        ),
        Rule(
            "unknown_customer", "known_customer IS NULL", "the customer doesn't exist"
        ),
        Rule(
            "invalid_order_date", "order_date IS NULL", "the order date is unreadable"
        ),
    ),
    corrections=(
        Rule(
            "unknown_order_status",
            "order_status = 'unknown'",
            "the status is missing or not understood",
        ),
    ),
)

ITEM_RULES = RuleSet(
    key="order_item_id",
    repeat="duplicate_order_item",
    removals=(
        Rule(
            "duplicate_order_item",
            "order_item_id IS NULL",
            "order_item_id is missing or was already kept",
        ),
        Rule(
            "orphan_order_item",
            "known_order IS NULL OR known_product IS NULL",
            "the order or product wasn't kept",
        ),
        Rule(
            "invalid_quantity",
            "quantity IS NULL OR quantity <= 0",
            "the quantity is missing or not positive",
        ),
        Rule(
            "invalid_unit_price",
            is_bad_price("unit_price"),
            "the unit price is missing or implausible",
        ),
    ),
    corrections=(
        Rule(
            "invalid_discount",
            f"discount_rate < 0 OR discount_rate > {MAX_DISCOUNT}",
            f"the discount lies outside 0 to {MAX_DISCOUNT} and was set to 0",
            {"discount_rate": "0BD"},
        ),
    ),
)

PAYMENT_RULES = RuleSet(
    key="order_id",
    repeat="duplicate_payment_order",
    removals=(Rule("orphan_payment", "known_order IS NULL", "the order wasn't kept"),),
    corrections=(
        Rule(
            "unclear_payment_status",
            "payment_status = 'unknown'",
            "the status is missing or not understood",
        ),
        Rule(
            "negative_payment",
            "amount_paid < 0",
            "the amount is negative and was set to 0",
            {"amount_paid": "0BD"},
        ),
    ),
)

_SHIPPED_DATE_REPAIR = {"shipped_date": f"date_add(order_date, {DEFAULT_DAYS_TO_SHIP})"}
_DELIVERED_DATE_REPAIR = {
    "delivered_date": f"date_add(shipped_date, {DEFAULT_DAYS_IN_TRANSIT})"
}

DELIVERY_RULES = RuleSet(
    key="order_id",
    repeat="duplicate_delivery_order",
    removals=(Rule("orphan_delivery", "known_order IS NULL", "the order wasn't kept"),),
    corrections=(
        Rule(
            "missing_shipped_date",
            "shipped_date IS NULL",
            "no shipping date; it was estimated",
            _SHIPPED_DATE_REPAIR,
        ),
        Rule(
            "shipped_before_order",
            "shipped_date < order_date",
            "shipped before the order; re-dated",
            _SHIPPED_DATE_REPAIR,
        ),
        Rule(
            "missing_delivered_date",
            "delivered_date IS NULL AND delivery_status = 'delivered'",
            "delivered without a date; it was estimated",
            _DELIVERED_DATE_REPAIR,
        ),
        Rule(
            "delivered_before_order",
            "delivered_date < order_date",
            "delivered before the order; re-dated",
            _DELIVERED_DATE_REPAIR,
        ),
    ),
)

RETURN_RULES = RuleSet(
    key="return_id",
    repeat="duplicate_return",
    removals=(
        Rule(
            "duplicate_return",
            "return_id IS NULL",
            "return_id is missing or was already accepted",
        ),
        Rule(
            "orphan_return",
            "known_order IS NULL OR known_product IS NULL",
            "the order or product wasn't kept",
        ),
    ),
    corrections=(
        Rule(
            "negative_refund",
            "refund_amount < 0",
            "the refund is negative and was set to 0",
            {"refund_amount": "0BD"},
        ),
    ),
)

RULES = {
    "shop_customers": CUSTOMER_RULES,
    "shop_products": PRODUCT_RULES,
    "shop_orders": ORDER_RULES,
    "shop_order_items": ITEM_RULES,
    "shop_payments": PAYMENT_RULES,
    "shop_deliveries": DELIVERY_RULES,
    "shop_returns": RETURN_RULES,
}
