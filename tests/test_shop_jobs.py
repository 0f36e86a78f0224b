import json

import pyarrow.parquet as pq
import pytest
from starloom.plans.shop import queries
from starloom.plans.shop.source_load import load_source_tables
from starloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, collect_by_key, make_feed, write_tables


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("shop"))


def test_source_load_skips_children_of_rejected_rows_and_is_idempotent(spark, tmp_path):
    orders = [dict(customer_id=9), dict(order_id=2, order_date="2025/03/10")]
    feed = make_feed(
        spark,
        tmp_path,
        shop_orders=orders,
        shop_payments=[dict(order_id=1), dict(order_id=2)],
    )
    warehouse = Warehouse.under(spark, str(tmp_path))
    for _ in range(2):
        counts = collect_by_key(
            load_source_tables(feed, warehouse),
            "table_name",
            "rows_loaded",
            "rows_ignored",
            "null_dates",
        )
        assert (counts["shop_orders"], counts["shop_order_items"]) == (
            (1, 1, 1),
            (0, 1, 0),
        )
        assert collect_multiset(
            warehouse["shop_payments"], "payment_id", "order_id"
        ) == {(1, 2): 1}


def test_customer_counts_match_between_feed_and_warehouse_including_non_buyers(
    spark, tmp_path
):
    customers = [
        dict(gender="f"),
        dict(customer_id=2, gender="f"),
        dict(customer_id=3, gender="m"),
    ]
    data_dir = write_tables(tmp_path / "data", shop_customers=customers)
    for work_path in (None, str(tmp_path)):
        by_gender = queries.shop_measure_explorer(
            spark,
            data_dir,
            ["revenue", "customer_count"],
            ["gender"],
            "true",
            work_path,
        )
        assert collect_multiset(by_gender) == {
            ("Female", 10, 2): 1,
            ("Male", None, 1): 1,
        }
        by_weekend = queries.shop_measure_explorer(
            spark, data_dir, ["customer_count"], ["is_weekend"], "true", work_path
        )
        assert collect_multiset(by_weekend) == {(0, 1): 1}


def test_ramadan_filter_preserves_deduplication_of_lines_across_orders(spark, tmp_path):
    orders = [{}, dict(order_id=2, order_date="2026-03-01")]
    lines = [{}, dict(order_id=2), dict(order_item_id=2, order_id=2, quantity=4)]
    data_dir = write_tables(tmp_path, shop_orders=orders, shop_order_items=lines)
    assert collect_multiset(queries.shop_ramadan_categories(spark, data_dir)) == {
        ("Food", 40, 4, 1): 1
    }
