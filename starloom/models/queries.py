"""Entry points for the estimates and models. Each takes a SparkSession and a directory of raw Parquet tables.

Queries that persist data accept `work_dir`, which defaults to the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import literal
from starloom.models import clusters, delivery_delay, demand, return_risk, sketches
from starloom.models.identity import build_identity_groups
from starloom.plans.shop.cleaning import CleanShopTables
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import FeedSales
from starloom.plans.ventes.orders import FeedOrders
from starloom.sources.feed import Feed
from starloom.sources.scratch import scratch_path, stage
from starloom.sources.warehouse import Warehouse

# Models are trained on orders before this date and evaluated on the rest.
SCORING_START_DATE = date(2026, 1, 1)


def approx_active_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by period and region from sketches persisted per month and region."""
    monthly_sketches = sketches.build_buyer_sketches(
        FeedSales(Feed.from_parquet(spark, data_dir))
    )
    return sketches.estimate_active_customers(
        Warehouse.under(spark, work_dir).replace("buyer_sketches", monthly_sketches)
    )


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 30th and 70th percentiles of client revenue, per year and overall."""
    return sketches.estimate_segment_thresholds(
        FeedOrders(Feed.from_parquet(spark, data_dir))
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client accounts into identities by shared emails and phone numbers."""
    return build_identity_groups(Feed.from_parquet(spark, data_dir)["raw_clients"])


def ramadan_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's daily demand into a baseline, a trend, and weekend and Ramadan lifts."""
    return demand.fit_demand(
        demand.compute_daily_demand(FeedOrders(Feed.from_parquet(spark, data_dir)))
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and revenue, and cluster the buyers into three segments."""
    return clusters.cluster_customers(
        clusters.build_purchase_profiles(FeedSales(Feed.from_parquet(spark, data_dir)))
    )
