"""Run the streaming jobs on stored tables by backfilling each table into an inbox and reading it in micro-batches.

Calling a job again with the same `work_dir` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_for_each
from starloom.operators.joins import distinct_keys
from starloom.plans.shop.cleaning import standardize_products
from starloom.sources.feed import Feed
from starloom.sources.scratch import scratch_path, stage
from starloom.sources.warehouse import Warehouse
from starloom.streaming.daily_revenue import DailyRevenue
from starloom.streaming.inbox import Inbox, catch_up
from starloom.streaming.order_intake import OrderIntake
from starloom.streaming.payment_match import PaymentMatcher, union_feeds
from starloom.streaming.return_windows import ReturnWindows


def _replay_as_stream(feed: Feed, table: str, work_dir: str) -> DataFrame:
    return (
        Inbox(table, f"{work_dir}/inbox/{table}")
        .backfill(feed[table])
        .stream(feed.spark)
    )


def stream_order_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate streaming shop orders and return row counts and amounts by arrival date and outcome."""
    feed = Feed.from_parquet(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    customers = stage(
        distinct_keys(feed["shop_customers"], "customer_id"), "customer_ids"
    )
    job = OrderIntake(Warehouse.under(spark, work_dir), customers)
    catch_up(
        _replay_as_stream(feed, "shop_orders", work_dir),
        job.apply_batch,
        f"{work_dir}/checkpoints/order_intake",
    )
    return job.outcomes()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the order file and return delivered order counts and revenue by day and city."""
    feed = Feed.from_parquet(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    job = DailyRevenue(Warehouse.under(spark, work_dir), feed["ref_regions"])
    catch_up(
        _replay_as_stream(feed, "raw_commandes", work_dir),
        job.apply_batch,
        f"{work_dir}/checkpoints/daily_revenue",
    )
    return job.totals()


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match streaming orders to payments and return each order with the payment made within a week, if any."""
    feed, work_dir = Feed.from_parquet(spark, data_dir), work_dir or scratch_path(
        spark, "stream"
    )
    job = PaymentMatcher(Warehouse.under(spark, work_dir))
    streams = run_for_each(
        spark,
        ["shop_orders", "shop_payments"],
        lambda table: _replay_as_stream(feed, table, work_dir),
    )
    catch_up(
        union_feeds(*streams.values()),
        job.apply_batch,
        f"{work_dir}/checkpoints/payment_match",
    )
    return job.matches()


def stream_return_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate streaming returns into counts and refunds per category and seven-day sliding window."""
    feed = Feed.from_parquet(spark, data_dir)
    work_dir = work_dir or scratch_path(spark, "stream")
    products = stage(
        standardize_products(feed["shop_products"]).select("product_id", "category"),
        "categories",
    )
    job = ReturnWindows(Warehouse.under(spark, work_dir), products)
    catch_up(
        _replay_as_stream(feed, "shop_returns", work_dir),
        job.apply_batch,
        f"{work_dir}/checkpoints/return_windows",
    )
    return job.windows()
