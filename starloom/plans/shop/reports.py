"""Report queries for the shop dashboard.

Window functions here run on pre-aggregated data with one row per month, region, category or period.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_label
from starloom.functions.labels import SEGMENTS, alert_level
from starloom.functions.numbers import growth_percent, round_money, percent, ratio
from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, explode_variants, project
from starloom.operators.ranking import top_k
from starloom.plans.policy import HOME_CITY
from starloom.plans.shop.dimensions import ramadan_flag
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.sources.scratch import stage

KPIS = (
    "revenue",
    "order_count",
    "customer_count",
    "basket",
    "returned_lines",
    "return_pct",
    "avg_delay_days",
    "refunds",
    "quantity_sold",
    "ramadan_revenue",
    "failure_pct",
)

# Top-k limit for each attribute ranked by revenue in the printed report.
TOP_K_BY_ATTRIBUTE = {"region": 8, "city": 10, "full_name": 10}


def kpis(sales: Sales) -> DataFrame:
    """Return the KPIs over all lines as a single row. The customer count includes customers with no purchases."""
    return sales.summarize(KPIS)


def top_customers_latest_quarter(
    sales: Sales, city: str = HOME_CITY, k: int = 10
) -> DataFrame:
    """Return the top `k` customers living in `city` by revenue in the quarter of the latest order."""
    (quarter_start,) = (
        sales.last_order_day().selectExpr("string(trunc(last_day, 'QUARTER'))").first()
    )
    in_quarter = f"order_date >= date({literal(quarter_start)})"
    quarter_lines = sales.rows_on(
        in_quarter, "customer_id", "order_id", "order_date", "total_amount"
    )
    spending = sales.catalog.summarize(
        quarter_lines, ["order_count", "revenue"], ["customer_id", "year", "quarter"]
    )
    city_customers = sales.customers("full_name", "city").filter(
        f"city = {literal(city)}"
    )
    ranked = top_k(
        spending.join(city_customers, "customer_id"),
        [],
        "revenue DESC, customer_id",
        k,
        "place_no",
    )
    return ranked.select(
        "place_no",
        "customer_id",
        "full_name",
        "year",
        "quarter",
        "order_count",
        "revenue",
    )


def top_customers(sales: Sales, city: str = HOME_CITY, k: int = 10) -> DataFrame:
    """Return the top `k` customers by revenue, overall and in `city`. Customers sharing a name and city are merged."""
    spending = sales.summarize(["revenue"], ["customer_id"]).join(
        sales.customers("full_name", "city"), "customer_id"
    )
    totals_by_name = aggregate(
        spending.withColumnRenamed("city", "customer_city"),
        ["full_name", "customer_city"],
        customer_count="count(*)",
        revenue=round_money("sum(revenue)"),
    )
    variants = [
        {"list_name": "'all'", "is_listed": "true"},
        {"list_name": "'home_city'", "is_listed": f"customer_city = {literal(city)}"},
    ]
    candidates = explode_variants(
        totals_by_name, variants, totals_by_name.columns
    ).filter("is_listed")
    ranked = top_k(
        candidates,
        ["list_name"],
        "revenue DESC, full_name, customer_city",
        k,
        "place_no",
    )
    return ranked.select("list_name", "place_no", *totals_by_name.columns)


def revenue_leaders(
    sales: Sales, limits: Mapping[str, int] = TOP_K_BY_ATTRIBUTE
) -> DataFrame:
    """Return the top values by revenue for each attribute in `limits`, in a single pass over all lines."""
    variants = [
        {"list_name": literal(name), "member": name, "places": f"{k:d}"}
        for name, k in limits.items()
    ]
    lines = explode_variants(
        sales.rows(*limits, "total_amount"), variants, ["total_amount"]
    )
    totals = aggregate(
        lines,
        ["list_name", "member", "places"],
        revenue=sales.catalog.measure("revenue"),
    )
    ranked = top_k(
        totals, ["list_name"], "revenue DESC, member", max(limits.values()), "place_no"
    )
    return ranked.filter("place_no <= places").select(
        "list_name", "place_no", "member", "revenue"
    )


def top_products(sales: Sales, k: int = 10, merge_namesakes: bool = False) -> DataFrame:
    """Return the `k` best-selling and the `k` most returned products, grouped by product ID by default.

    `merge_namesakes` groups by name and category instead. Only then can products with no returns pad the returns ranking.
    """
    group_cols = (
        ["product_name", "category"]
        if merge_namesakes
        else ["product_id", "product_name", "category"]
    )
    products = sales.summarize(
        ["quantity_sold", "revenue", "returned_lines", "refunds"], group_cols
    )
    variants = [
        {"list_name": "'sold'", "times": "quantity_sold", "amount": "revenue"},
        {"list_name": "'returned'", "times": "returned_lines", "amount": "refunds"},
    ]
    candidates = explode_variants(products, variants, products.columns).filter(
        "true" if merge_namesakes else "times > 0"
    )
    ranked = top_k(
        candidates,
        ["list_name"],
        ", ".join(["times DESC", "amount DESC", *group_cols]),
        k,
        "place_no",
    )
    return ranked.select("list_name", "place_no", *products.columns)


def top_products_per_quarter(
    sales: Sales, city: str = HOME_CITY, k: int = 10
) -> DataFrame:
    """Return each quarter's top `k` products by revenue for sold lines delivered to `city`."""
    group_cols = ["year", "quarter", "product_name", "category"]
    products = sales.summarize(
        ["quantity_sold", "revenue"],
        group_cols,
        f"{IS_SOLD} AND city = {literal(city)}",
    )
    order_by = "revenue DESC, quantity_sold DESC, product_name, category"
    ranked = top_k(products, ["year", "quarter"], order_by, k, "place_no")
    return ranked.select(
        "year",
        "quarter",
        "place_no",
        "product_name",
        "category",
        "quantity_sold",
        "revenue",
    )


def recent_top_products(sales: Sales, city: str = HOME_CITY, k: int = 10) -> DataFrame:
    """Return the top `k` products in the city's latest quarter, padded from earlier quarters if needed."""
    quarterly = top_products_per_quarter(sales, city, k).withColumnRenamed(
        "place_no", "place_in_quarter"
    )
    ranked = top_k(
        quarterly, [], "year DESC, quarter DESC, place_in_quarter", k, "place_no"
    )
    return ranked.select(
        "place_no",
        "year",
        "quarter",
        "product_name",
        "category",
        "quantity_sold",
        "revenue",
    )


def region_month_revenue(sales: Sales) -> DataFrame:
    """Aggregate revenue from sold lines by month and delivery region over the full history."""
    return sales.summarize(["revenue"], ["month_label", "region"], IS_SOLD)


def region_month_growth(sales: Sales, months: int = 12) -> DataFrame:
    """Compute each region's recent monthly revenue from sold lines, its rank, and growth since its previous month with sales."""
    daily = stage(
        sales.summarize(["revenue"], ["order_date", "region", "order_status"]),
        "daily_revenue",
    )
    start_date = aggregate(
        daily, start=f"add_months(max(order_date), {-months:d})"
    ).scalar()
    recent = with_columns(
        daily.filter(IS_SOLD).filter(F.col("order_date") >= start_date),
        month_label=month_label("order_date"),
    )
    monthly = with_columns(
        sales.catalog.roll_up(recent, ["month_label", "region"], ["revenue"]),
        region_rank="rank() OVER (PARTITION BY month_label ORDER BY revenue DESC)",
        previous_revenue="lag(revenue) OVER (PARTITION BY region ORDER BY month_label)",
    )
    return with_columns(
        monthly, growth_pct=growth_percent("revenue", "previous_revenue")
    )


def basket_by_segment(sales: Sales) -> DataFrame:
    """Compute average order value per customer segment, overall and by delivery region."""
    regional_totals = sales.summarize(
        ["order_count", "revenue"], ["segment_client", "region"], IS_SOLD
    )
    grouping_sets = [
        {"cut_name": "'segment'", "region": "''"},
        {"cut_name": "'segment_region'", "region": "region"},
    ]
    # Each order has one customer and one region, so the distinct order counts are additive here.
    return aggregate(
        explode_variants(
            regional_totals, grouping_sets, ["segment_client", "order_count", "revenue"]
        ),
        ["cut_name", "segment_client", "region"],
        order_count="sum(order_count)",
        revenue=round_money("sum(revenue)"),
        basket=ratio("sum(revenue)", "sum(order_count)"),
    )


def return_alerts(sales: Sales) -> DataFrame:
    """Compute each category's return rate (share of lines with a matched return) and alert level."""
    rates = sales.summarize(
        ["line_count", "returned_lines", "return_pct"], ["category"]
    )
    return with_columns(
        rates, alert_level=alert_level("returned_lines", out_of="line_count")
    )


def ramadan_categories(sales: Sales) -> DataFrame:
    """Rank categories by revenue during Ramadan."""
    lines = sales.rows_on(
        f"{ramadan_flag('order_date')} = 1", "category", "total_amount", "quantity"
    )
    categories = sales.catalog.summarize(
        lines, ["revenue", "quantity_sold"], ["category"]
    )
    return with_columns(categories, category_rank="rank() OVER (ORDER BY revenue DESC)")


def ramadan_index(sales: Sales, category: str = "Food") -> DataFrame:
    """Index a category's revenue per day with sales, in and outside Ramadan, against a non-Ramadan baseline of 100."""
    periods = sales.summarize(
        ["revenue", "quantity_sold", "line_mean", "day_count", "daily_revenue"],
        ["periode"],
        f"{IS_SOLD} AND category = {literal(category)}",
    )
    with_baseline = with_columns(
        periods, base="max(IF(periode = 'Hors Ramadan', daily_revenue, NULL)) OVER ()"
    )
    return project(
        with_baseline.filter("base IS NOT NULL"),
        *periods.columns,
        ramadan_index=percent("daily_revenue", "base"),
    )


def customer_base(sales: Sales) -> DataFrame:
    """Count all customers by home region and segment."""
    segment_counts = {
        name.lower(): f"count_if(segment_client = '{name}')" for name in SEGMENTS
    }
    return aggregate(
        sales.customers("region", "segment_client"),
        ["region"],
        customer_count="count(*)",
        **segment_counts,
    )
