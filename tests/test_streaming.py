"""Test each streaming job with out-of-order input files and a mid-batch crash."""

import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators import joins
from starloom.operators.joins import distinct_keys
from starloom.plans.shop.cleaning import standardize_products
from starloom.sources.feed import Feed
from starloom.sources.files import Folder
from starloom.sources.warehouse import Warehouse
from starloom.streaming.daily_revenue import DailyRevenue
from starloom.streaming.inbox import Inbox, catch_up, start
from starloom.streaming.order_intake import OrderIntake
from starloom.streaming.payment_match import PaymentMatcher, union_feeds
from starloom.streaming.queries import stream_return_windows
from starloom.streaming.return_windows import ReturnWindows
from tests.support import (
    assert_matches_spec,
    collect_multiset,
    collect_by_key,
    make_feed,
    get_physical_plan,
    write_table,
    write_tables,
)


@pytest.fixture
def feed(spark, small_data):
    return Feed.from_parquet(spark, small_data)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.under(spark, str(tmp_path))


@pytest.fixture
def shuffled_stream(spark, small_data, tmp_path):
    """Return a factory that randomly splits a table into three files and streams one file per micro-batch."""

    def make_stream(table):
        rows = pq.read_table(f"{small_data}/{table}.parquet").to_pylist()
        random.Random(10).shuffle(rows)
        for part in range(3):
            write_table(tmp_path / table / f"{part}.parquet", table, rows[part::3])
        return Inbox(table, str(tmp_path / table), files_per_batch=1).stream(spark)

    return make_stream


@pytest.fixture
def run_with_crashes(tmp_path, monkeypatch):
    """Return a runner that crashes a job twice, then resumes it from its checkpoint.

    The job crashes between two commits of its second batch, then right after that batch's last commit.
    """

    def run(job, stream):
        commit_counter = count(1)
        original_publish = Folder.publish_json
        checkpoint_dir = f"{tmp_path}/checkpoint"

        def publish_once_then_fail(folder, name, document):
            if next(commit_counter) > 1:
                raise InterruptedError
            original_publish(folder, name, document)

        def crash_mid_batch(batch_df, batch_id):
            with monkeypatch.context() as patch:
                if batch_id == 1:
                    patch.setattr(Folder, "publish_json", publish_once_then_fail)
                job.apply_batch(batch_df, batch_id)

        def crash_after_batch(batch_df, batch_id):
            job.apply_batch(batch_df, batch_id)
            raise InterruptedError

        for apply_batch in (crash_mid_batch, crash_after_batch):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                catch_up(stream, apply_batch, checkpoint_dir)
        catch_up(stream, job.apply_batch, checkpoint_dir)

    return run


def test_order_intake_matches_batch_cleaning(
    feed, warehouse, shuffled_stream, run_with_crashes, small_data
):
    job = OrderIntake(warehouse, distinct_keys(feed["shop_customers"], "customer_id"))
    run_with_crashes(job, shuffled_stream("shop_orders"))
    assert_matches_spec(job.outcomes().toArrow(), "stream_order_intake", small_data)
    assert_matches_spec(job.accepted().toArrow(), "shop_clean_orders", small_data)


def test_daily_revenue_retracts_amended_orders(
    feed, warehouse, shuffled_stream, run_with_crashes, small_data
):
    job = DailyRevenue(warehouse, feed["ref_regions"])
    run_with_crashes(job, shuffled_stream("raw_commandes"))
    assert_matches_spec(job.totals().toArrow(), "stream_daily_revenue", small_data)


def test_return_windows_count_each_return_once(
    feed, warehouse, shuffled_stream, run_with_crashes, small_data
):
    job = ReturnWindows(warehouse, standardize_products(feed["shop_products"]))
    run_with_crashes(job, shuffled_stream("shop_returns"))
    assert_matches_spec(job.windows().toArrow(), "stream_return_windows", small_data)


def test_payments_match_orders_regardless_of_arrival_order(
    warehouse, shuffled_stream, run_with_crashes, small_data
):
    job = PaymentMatcher(warehouse)
    run_with_crashes(
        job,
        union_feeds(shuffled_stream("shop_orders"), shuffled_stream("shop_payments")),
    )
    assert_matches_spec(
        job.matches().toArrow(), "stream_order_payment_match", small_data
    )


def test_late_arriving_order_row_marks_higher_row_numbers_as_duplicates(
    spark, warehouse, tmp_path
):
    rows = [dict(order_date="?"), {}, dict(customer_id=9), {}]
    feed = make_feed(spark, tmp_path, shop_orders=rows)
    job = OrderIntake(warehouse, feed["shop_customers"])
    job.apply_batch(feed["shop_orders"].filter("row_no != 2"), 0)
    assert collect_by_key(job.quarantined(), "row_no", "reason") == {
        1: "invalid_order_date",
        3: "unknown_customer",
    }
    job.apply_batch(feed["shop_orders"].filter("row_no = 2"), 1)
    reasons = collect_by_key(job.quarantined(), "row_no", "reason")
    assert reasons == {
        1: "invalid_order_date",
        3: "duplicate_order",
        4: "duplicate_order",
    }
    assert job.accepted().count() == 1


def test_late_arriving_order_row_with_earlier_timestamp_shifts_payment_window(
    spark, warehouse, tmp_path
):
    noon = datetime(2025, 3, 28, 12)
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    orders = [dict(landed_at=noon), dict(landed_at=noon - microsecond)]
    payments = [
        dict(landed_at=noon + week),
        dict(row_no=3, landed_at=noon - timedelta(seconds=1.9)),
    ]
    feed = make_feed(spark, tmp_path, shop_orders=orders, shop_payments=payments)
    job = PaymentMatcher(warehouse)
    events = union_feeds(feed["shop_orders"], feed["shop_payments"])
    for row_no, expected in {1: (1, 168 * 3600), 2: (None, None), 3: (3, -1)}.items():
        job.apply_batch(events.filter(f"row_no = {row_no}"), row_no)
        assert collect_multiset(job.matches(), "payment_row_no", "wait_seconds") == {
            expected: 1
        }


def test_running_stream_drops_group_when_its_last_order_is_cancelled(
    spark, feed, warehouse, tmp_path
):
    job = DailyRevenue(warehouse, feed["ref_regions"])
    inbox = tmp_path / "inbox"
    write_table(inbox / "first.parquet", "raw_commandes", [{}])
    write_table(
        tmp_path / "second.parquet", "raw_commandes", [dict(row_no=2, statut="KO")]
    )
    stream = Inbox("raw_commandes", str(inbox)).stream(spark)
    query = start(
        stream, job.apply_batch, f"{tmp_path}/checkpoint", every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_multiset(job.totals(), "nb_commandes", "ca_ttc") == {(1, 120): 1}
        (inbox / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
        assert job.totals().count() == 0
    finally:
        query.stop()


def test_backfill_runs_once_and_preserves_existing_inbox_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    for return_id in (2, 3):
        new_rows = [dict(row_no=return_id, return_id=return_id)]
        write_table(
            tmp_path / f"inbox/shop_returns/{return_id}.parquet",
            "shop_returns",
            new_rows,
        )
        assert collect_multiset(
            stream_return_windows(spark, data_dir, str(tmp_path)), "return_count"
        ) == {(return_id,): 7}


def test_key_inspection_does_not_evaluate_payment_join(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = make_feed(spark, tmp_path)
    job = PaymentMatcher(warehouse)
    events = union_feeds(feed["shop_orders"], feed["shop_payments"])
    job.apply_batch(events.filter("is_order"), 0)
    plans, original_inspect = [], joins._inspect
    monkeypatch.setattr(
        joins,
        "_inspect",
        lambda keys, order: plans.append(get_physical_plan(keys))
        or original_inspect(keys, order),
    )
    job.apply_batch(events.filter("NOT is_order"), 1)
    assert collect_multiset(job.matches(), "order_id", "is_paid") == {(1, True): 1}
    assert ["Join" in plan for plan in plans] == [False] * 3
