"""Test incremental star schema loads against full loads. All rows are synthetic."""

import random
from datetime import datetime

import pytest

from starloom.plans.shop.incremental import IncrementalStar
from starloom.plans.shop.measures import LINE_COLUMNS
from starloom.plans.shop.queries import shop_star_incremental
from starloom.plans.shop.sales import WarehouseSales
from starloom.sources.batches import BatchedTables
from starloom.sources.feed import SHOP_SCHEMAS
from starloom.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_spec,
    collect_by_key,
    run_spec_query,
    write_tables,
)

MARCH, APRIL, MAY = (datetime(2026, month, 5) for month in (3, 4, 5))
BATCHES = {"backfill": MARCH, "2026-04": APRIL, "2026-05": MAY}


def collect_report(spark, data_dir, work_dir=None) -> dict:
    report = shop_star_incremental(spark, data_dir, work_dir)
    return collect_by_key(report, *report.columns)


def read_star_tables(spark, work_dir) -> dict:
    return IncrementalStar(Warehouse.under(spark, work_dir)).tables()


def assert_matches_full_load(star_tables, data_dir) -> None:
    assert_matches_spec(
        WarehouseSales(star_tables).rows(*LINE_COLUMNS).toArrow(),
        "shop_sales_wide",
        data_dir,
    )


def generate_tables_with_duplicates(rng) -> dict:
    """Generate tables in which a small set of IDs repeat with varying foreign keys and values, arriving in any order."""
    choices = {
        "customer_id": range(25),
        "product_id": range(25),
        "order_id": range(150),
        "order_item_id": range(300),
        "return_id": range(150),
        "full_name": ["Ana Vel", "Omar Vel"],
        "city": ["Zelmara", "Elsewhere"],
        "category": ["Food", "Home"],
        "order_date": ["2024-12-30", "2025-03-10", "2025-03-12", "never"],
        "order_status": ["done", "done", "return", "cancel"],
        "quantity": [0, 1, 2, 3],
        "unit_price": ["10", "4000"],
        "amount_paid": ["10", "999.99"],
        "payment_method": [f"Voucher {i}" for i in range(60)],
        "delivery_city": [f"Village {i}" for i in range(60)],
        "refund_amount": ["1", "7"],
    }
    row_counts = dict(zip(SHOP_SCHEMAS, (60, 60, 350, 600, 150, 150, 600)))
    return {
        table: [
            {
                name: rng.choice([None, *values, *values])
                for name, values in choices.items()
                if name in schema
            }
            | {
                "row_no": row_no,
                "landed_at": rng.choices([MARCH, APRIL, MAY], [92, 4, 4])[0],
            }
            for row_no in range(row_counts[table])
        ]
        for table, schema in SHOP_SCHEMAS.items()
    }


def test_incremental_load_matches_full_load_after_each_batch(spark, tmp_path):
    tables, expected, previous = (
        generate_tables_with_duplicates(random.Random(5)),
        {},
        {},
    )
    for batch_name, cutoff in BATCHES.items():
        snapshot = {
            table: [row for row in rows if row["landed_at"] <= cutoff]
            for table, rows in tables.items()
        }
        data_dir = write_tables(tmp_path / batch_name, **snapshot)
        lines = run_spec_query("shop_sales_wide", data_dir).to_pylist()
        current = {
            line["order_item_id"]: line | {"segment_client": None} for line in lines
        }
        expected[batch_name] = (
            sum(row["landed_at"] == cutoff for rows in tables.values() for row in rows),
            len(current.keys() - previous.keys()),
            sum(
                current[line_id] != previous[line_id]
                for line_id in current.keys() & previous.keys()
            ),
            len(previous.keys() - current.keys()),
            len(lines),
            sum(line["segment_client"] == "Gold" for line in lines),
            *(
                sum(line[column] for line in lines)
                for column in ("total_amount", "amount_paid", "refund_amount")
            ),
        )
        previous = current
    assert all(
        expected[batch_name][1] and expected[batch_name][2]
        for batch_name in ("2026-04", "2026-05")
    )
    assert collect_report(spark, data_dir, tmp_path / "work") == expected
    assert_matches_full_load(read_star_tables(spark, tmp_path / "work"), data_dir)


def test_uncommitted_batch_is_invisible_and_rerun_loads_late_rows_of_committed_batch(
    spark, tmp_path, monkeypatch
):
    work_dir = tmp_path / "work"
    tables = {
        "shop_customers": [dict(row_no=5)],
        "shop_orders": [{}, dict(order_id=2, customer_id=0), dict(order_id=3)],
        "shop_order_items": [
            dict(order_id=2),
            {},
            dict(order_item_id=2),
            dict(order_item_id=3, order_id=3),
        ],
    }
    initial_dir = write_tables(tmp_path / "first", **tables)
    assert collect_report(spark, initial_dir, work_dir) == {
        "backfill": (12, 3, 0, 0, 3, 0, 30, 10, 10)
    }
    before = read_star_tables(spark, work_dir)

    # The late-arriving customer makes order 2 valid, which reassigns line 1 from order 1 to order 2.
    updated_dir = write_tables(
        tmp_path / "grown",
        **tables | {"shop_customers": [dict(row_no=5), dict(customer_id=0)]},
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchedTables, "commit", lambda *_: 1 / 0)
        shop_star_incremental(spark, updated_dir, work_dir)
    assert_matches_full_load(read_star_tables(spark, work_dir), initial_dir)

    assert collect_report(spark, updated_dir, work_dir) == {
        "backfill": (13, 3, 0, 0, 3, 0, 30, 10, 10)
    }
    after = read_star_tables(spark, work_dir)
    assert_matches_full_load(after, updated_dir)
    assert collect_by_key(after["fact_sales"], "order_item_id", "batch_no") == {
        1: 1,
        2: 1,
        3: 0,
    }
    for table, *key_columns in (
        ("fact_sales", "sales_key", "order_item_id"),
        ("dim_customer", "customer_key", "customer_id"),
    ):
        assert (
            collect_by_key(before[table], *key_columns).items()
            <= collect_by_key(after[table], *key_columns).items()
        )

    files = set(work_dir.rglob("*"))
    assert collect_report(spark, updated_dir, work_dir) == {
        "backfill": (13, 3, 0, 0, 3, 0, 30, 10, 10)
    }
    assert set(work_dir.rglob("*")) == files


def test_empty_feed_produces_backfill_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SHOP_SCHEMAS, []))
    assert collect_report(spark, data_dir) == {"backfill": (0,) * 9}


@pytest.mark.parametrize(
    "own_limit, in_batch", [("10MB", "262144"), ("1k", "1024"), ("-1", "-1")]
)
def test_batch_caps_and_restores_broadcast_threshold(
    spark, tmp_path, monkeypatch, configure, own_limit, in_batch
):
    def raise_with_threshold(_):
        raise InterruptedError(spark.conf.get(config_key))

    config_key = "spark.sql.autoBroadcastJoinThreshold"
    configure({config_key: own_limit})
    monkeypatch.setattr(
        "starloom.plans.shop.revision.Revision.write", raise_with_threshold
    )
    with pytest.raises(InterruptedError, match=f"^{in_batch}$"):
        shop_star_incremental(spark, write_tables(tmp_path))
    assert spark.conf.get(config_key) == own_limit
