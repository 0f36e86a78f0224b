"""Test the shop's business rules on handwritten rows. All names and addresses are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from starloom.operators.history import OPEN_END_DATE
from starloom.plans.shop import cleaning, history, reports
from starloom.plans.shop.cleaning import CleanShopTables, get_latest_returns
from starloom.plans.shop.issues import stage_for_log, find_table_issues
from starloom.plans.shop.measures import LINE_COLUMNS, SHOP_CATALOG
from starloom.plans.shop.sales import FeedSales, WarehouseSales
from starloom.plans.shop.schema import DIMENSIONS, FACT_TABLE
from starloom.plans.shop.star import ShopStar, with_order_year
from tests.support import (
    collect_multiset,
    execute_and_get_plan,
    collect_by_key,
    make_feed,
    count_shuffled_rows,
)


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that builds a feed from tables named without the ``shop_`` prefix."""
    return lambda **tables: make_feed(
        spark, tmp_path, **{f"shop_{name}": rows for name, rows in tables.items()}
    )


def collect_issues(clean_tables, table):
    return sorted(
        collect_multiset(
            find_table_issues(clean_tables, table), "row_no", "issue_type"
        ).elements()
    )


def test_order_deduplication_keeps_first_valid_row_and_rejects_later_rows(shop):
    orders = [
        dict(customer_id=9, order_date="soon"),
        dict(order_date="31/02/2025"),
        dict(order_status="", total_amount=None),
        dict(order_status=None, total_amount=None),
        dict(customer_id=9),
        dict(order_id=None),
        dict(order_id=2, order_status=" Annulé", total_amount="-1"),
    ]
    clean_tables = CleanShopTables(shop(orders=orders))
    valid_orders = collect_by_key(
        clean_tables["shop_orders"],
        "order_id",
        "row_no",
        "order_status",
        "source_total_amount",
    )
    assert valid_orders == {1: (3, "unknown", 0), 2: (7, "cancelled", -1)}
    assert collect_issues(clean_tables, "shop_orders") == [
        (1, "unknown_customer"),
        (2, "invalid_order_date"),
        (3, "unknown_order_status"),
        (4, "exact_duplicate"),
        (5, "duplicate_order"),
        (6, "duplicate_order"),
    ]


def test_email_deduplication_ignores_rejected_customers(shop):
    customers = [
        dict(customer_id=5, email=" Ana@Mail.test"),
        dict(customer_id=5, email="bo@mail.test"),
        dict(customer_id=1, email="ana@mail.test"),
        dict(customer_id=2, email="bo@mail.test"),
        dict(customer_id=3, email="no.domain@mail"),
    ]
    assert collect_by_key(
        CleanShopTables(shop(customers=customers))["shop_customers"],
        "customer_id",
        "email",
    ) == {
        5: "ana@mail.test",
        1: "duplicate_email_1@shop.invalid",
        2: "bo@mail.test",
        3: "unknown_email_3@shop.invalid",
    }


def test_age_groups_change_on_the_birthday(shop):
    age_groups = {"2008-05-27": "Under 18", "2008-05-26": "18-24", "1971-05-26": "55+"}
    age_groups |= {"2035-01-01": "Under 18", "?": "Unknown"}
    customers = [
        dict(customer_id=i, birth_date=birth_date)
        for i, birth_date in enumerate(age_groups)
    ]
    clean_df = CleanShopTables(shop(customers=customers))["shop_customers"]
    assert collect_by_key(clean_df, "customer_id", "age_group") == dict(
        enumerate(age_groups.values())
    )


def test_median_price_includes_restated_rows_but_not_exact_duplicates_or_padded_categories(
    shop,
):
    products = [
        *[dict(price="10.00")] * 3,
        dict(price="20.01"),
        dict(product_id=2, category="Food ", price="900"),
        dict(product_id=3, category=" Food", price="50000.01"),
        dict(product_id=4, category="Home", price=None),
    ]
    prices = collect_by_key(
        CleanShopTables(shop(products=products))["shop_products"], "product_id", "price"
    )
    assert prices == {1: 10, 2: 900, 3: Decimal("15.01"), 4: 100}


def test_delivery_dates_are_repaired_in_order(shop):
    deliveries = [
        dict(order_id=1, shipped_date=None, delivered_date=None),
        dict(
            order_id=2,
            shipped_date="2025-03-01",
            delivered_date="2025-03-02",
            delivery_status="KO",
        ),
        dict(order_id=3, delivered_date=None, delivery_status="In_Transit"),
        dict(order_id=4, shipped_date="2025-03-20", delivered_date="2025-03-10"),
        dict(order_id=4),
        dict(order_id=9),
    ]
    clean_tables = CleanShopTables(
        shop(orders=[dict(order_id=i) for i in range(1, 5)], deliveries=deliveries)
    )
    assert collect_by_key(
        clean_tables["shop_deliveries"], "order_id", "delivery_delay_days"
    ) == {1: 4, 2: 4, 3: None, 4: 0}
    assert collect_issues(clean_tables, "shop_deliveries") == [
        (1, "missing_delivered_date"),
        (1, "missing_shipped_date"),
        (2, "delivered_before_order"),
        (2, "shipped_before_order"),
        (5, "duplicate_delivery_order"),
        (6, "orphan_delivery"),
    ]


def test_superseded_return_is_still_logged_and_used_for_deduplication(shop):
    returns = [
        dict(refund_amount="-1"),
        dict(return_id=2, refund_amount="7"),
        dict(refund_amount="9"),
    ]
    clean_tables = CleanShopTables(shop(returns=returns))
    assert collect_multiset(
        get_latest_returns(clean_tables["shop_returns"]), "return_id", "refund_amount"
    ) == {(2, 7): 1}
    assert collect_issues(clean_tables, "shop_returns") == [
        (1, "negative_refund"),
        (3, "duplicate_return"),
    ]


def test_payment_is_allocated_across_lines_and_return_to_first_line_only(shop):
    lines = [
        dict(order_item_id=7),
        dict(order_item_id=2, quantity=0),
        dict(order_item_id=5),
        dict(order_item_id=9),
    ]
    sales_df = FeedSales(shop(order_items=lines)).rows(
        "order_item_id", "amount_paid", "is_returned", "refund_amount"
    )
    line_payment = Decimal("3.33")
    assert collect_multiset(sales_df) == Counter(
        [(5, line_payment, 1, 10), (7, line_payment, 0, 0), (9, line_payment, 0, 0)]
    )


def test_zero_total_order_is_allocated_zero_payment(shop):
    feed = shop(order_items=[dict(unit_price="0.01", discount_rate="0.8")])
    assert collect_multiset(FeedSales(feed).rows("total_amount", "amount_paid")) == {
        (0, 0): 1
    }


def test_order_without_payment_or_delivery_uses_unknown_members(shop):
    sales = FeedSales(shop(payments=[], deliveries=[]))
    line = sales.rows("payment_status", "amount_paid", "city", "delivery_delay_days")
    assert collect_multiset(line) == {("unknown", 0, "Unknown", None): 1}


def test_segment_upgrades_month_after_purchase_and_downgrades_twelve_months_later(shop):
    orders = [dict(order_date="2024-01-31"), dict(order_id=2, order_date="2025-06-01")]
    lines = [dict(unit_price="15000"), dict(order_item_id=2, order_id=2)]
    versions = history.build_segment_history(
        FeedSales(shop(orders=orders, order_items=lines))
    )
    assert collect_by_key(
        versions,
        "version_no",
        "segment_client",
        "revenue_12m",
        "date_debut",
        "date_fin",
    ) == {
        1: ("Bronze", 0, date(2024, 1, 1), date(2024, 2, 1)),
        2: ("Gold", 15000, date(2024, 2, 1), date(2025, 2, 1)),
        3: ("Bronze", 0, date(2025, 2, 1), OPEN_END_DATE),
    }


def test_ramadan_index_is_empty_without_sales_outside_ramadan(shop):
    assert (
        reports.ramadan_index(
            FeedSales(shop(orders=[dict(order_date="2026-03-01")]))
        ).count()
        == 0
    )


def test_roll_up_recomputes_means_and_rejects_distinct_counts(shop):
    lines = [
        dict(order_item_id=i, quantity=quantity)
        for i, quantity in enumerate([1, 1, 1, 5])
    ]
    summary_df = FeedSales(shop(order_items=lines)).summarize(
        ["revenue", "line_count", "order_count"], ["quantity"]
    )
    assert collect_multiset(
        SHOP_CATALOG.roll_up(summary_df, [], ["revenue", "line_mean"])
    ) == {(80, 20): 1}
    for measure in ("order_count", "basket"):
        with pytest.raises(ValueError, match="doesn't add up"):
            SHOP_CATALOG.roll_up(summary_df, [], [measure])


def test_summarize_filters_on_computed_dimensions_and_rejects_unknown_names(shop):
    sales = FeedSales(shop())
    assert collect_multiset(sales.summarize(["line_count"])) == {(1,): 1}
    assert collect_multiset(
        sales.summarize(
            ["revenue"], ["month"], "YEAR = 2025 AND quarter_label = '2025-Q1'"
        )
    ) == {(3, 10): 1}
    with pytest.raises(ValueError, match="Unknown measure 'profit'"):
        sales.summarize(["profit"])
    with pytest.raises(ValueError, match="Unknown dimension 'colour'"):
        sales.summarize(["revenue"], ["colour"])


def test_single_column_projection_matches_full_projection(shop):
    sales = FeedSales(shop())
    (line,) = sales.rows(*LINE_COLUMNS).collect()
    for column in (
        "customer_region",
        "gender",
        "delivery_delay_days",
        "shipping_company",
        "segment_client",
    ):
        assert sales.rows(column).collect() == [(line[column],)]


def test_query_prunes_unused_tables_and_columns(shop):
    result_df = FeedSales(shop()).summarize(["revenue"], ["category"])
    tables = {
        file.rpartition("/shop_")[2].removesuffix(".parquet")
        for file in result_df.inputFiles()
    }
    assert tables == {"customers", "products", "orders", "order_items"}
    plan = execute_and_get_plan(result_df)
    assert not any(
        word in plan
        for word in (
            "supplier",
            "email",
            "landed_at",
            "Python",
            "NestedLoop",
            "Cartesian",
        )
    )


def test_returns_join_shuffles_only_lines_of_returned_orders(
    spark, tmp_path, like_a_cluster
):
    orders = [dict(order_id=i) for i in range(300)]
    lines = [dict(order_item_id=i, order_id=i) for i in range(300)]
    sales = FeedSales(
        make_feed(spark, tmp_path, shop_orders=orders, shop_order_items=lines)
    )
    joined_df = sales.rows("order_item_id", "is_returned")
    assert collect_multiset(joined_df, "is_returned") == {(0,): 299, (1,): 1}
    assert 0 < count_shuffled_rows(joined_df, "order_item_id") < 10


def test_duplicate_detection_shuffles_full_rows_only_once(
    spark, tmp_path, like_a_cluster
):
    feed = make_feed(
        spark,
        tmp_path,
        shop_order_items=[dict(order_item_id=i) for i in (*range(300), 7)],
    )
    issues = find_table_issues(CleanShopTables(feed, stage_for_log), "shop_order_items")
    assert collect_by_key(issues, "row_no", "issue_type") == {301: "exact_duplicate"}
    assert 0 < count_shuffled_rows(issues, "unit_price") < 320


def test_wide_lines_are_not_shuffled_with_order_string_columns(shop, like_a_cluster):
    wide_df = FeedSales(
        shop(order_items=[dict(order_item_id=i) for i in range(300)])
    ).rows(*LINE_COLUMNS)
    assert collect_multiset(
        wide_df, "full_name", "shipping_company", "product_name"
    ) == {("Ana Vel", "Swift", "Tea"): 300}
    assert 0 < count_shuffled_rows(wide_df, "full_name") < 10


def test_duplicate_detection_does_not_shuffle_rows_with_unique_keys(
    shop, like_a_cluster
):
    feed = shop(
        order_items=[dict(order_item_id=i) for i in (*range(300), 7, None, None)]
    )
    issues = find_table_issues(CleanShopTables(feed, stage_for_log), "shop_order_items")
    expected = {
        301: "exact_duplicate",
        302: "duplicate_order_item",
        303: "exact_duplicate",
    }
    assert collect_by_key(issues, "row_no", "issue_type") == expected
    assert count_shuffled_rows(issues, "unit_price") < 30
    assert count_shuffled_rows(issues, "kept_row_no") < 10


def test_star_schema_shuffles_lines_without_order_or_product_attributes(
    shop, like_a_cluster
):
    star = ShopStar(shop(order_items=[dict(order_item_id=i) for i in range(300)]))
    assert not {"customer_id", "order_date", "order_status"} & set(
        star["shop_order_items"].columns
    )
    sales = WarehouseSales(
        star.several(DIMENSIONS) | {FACT_TABLE: with_order_year(star[FACT_TABLE])}
    )
    lines = sales.rows("product_name", "category", "customer_id")
    assert collect_multiset(lines) == {("Tea", "Food", 1): 300}
    assert count_shuffled_rows(lines, "product_name") < 10


def test_cleaning_shuffles_only_potentially_invalid_or_duplicate_lines(
    shop, like_a_cluster
):
    valid_rows = [dict(order_item_id=i) for i in range(300)]
    defects = [
        dict(order_id=9),
        dict(order_id=None),
        dict(product_id=9),
        dict(quantity=0),
        dict(discount_rate="2"),
    ]
    invalid_rows = [
        dict(defect, order_item_id=key)
        for i, defect in enumerate(defects)
        for key in (i, 1000 + i, None)
    ]
    feed = shop(
        order_items=[*invalid_rows, *valid_rows, dict(order_item_id=77, quantity=5)]
    )
    tables = (
        feed["shop_order_items"],
        feed["shop_orders"].select("order_id"),
        feed["shop_products"][["product_id"]],
    )
    optimized_df = cleaning.clean_order_items_by_ids(*tables)
    baseline_df = cleaning.clean_order_items(*tables)
    assert (optimized_df.dtypes, collect_multiset(optimized_df)) == (
        baseline_df.dtypes,
        collect_multiset(baseline_df),
    )
    assert count_shuffled_rows(optimized_df, "unit_price") < 40


def test_rejected_payments_are_classified_without_shuffling_all_orders(
    shop, like_a_cluster
):
    payments = [
        dict(payment_id=i, order_id=order_id) for i, order_id in enumerate([1, 1, 999])
    ]
    feed = shop(orders=[dict(order_id=i) for i in range(300)], payments=payments)
    issues = find_table_issues(
        CleanShopTables(feed, stage_for_log), "shop_payments"
    ).filter("action = 'removed'")
    assert collect_by_key(issues, "row_no", "issue_type") == {
        2: "duplicate_payment_order",
        3: "orphan_payment",
    }
    assert count_shuffled_rows(issues, "order_id") < 50
