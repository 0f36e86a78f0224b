"""Segment customers into three clusters by recency, frequency and revenue (RFM) using k-means.

Centroids are initialized from the means of the Gold, Silver and Bronze segments. A k-means iteration
never increases the sum of squared distances, so the result is never worse than those fixed segments,
and no random seed is needed. MLlib's KMeans does not accept initial centroids, so each iteration is
implemented here as one aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from starloom.functions.labels import revenue_segment
from starloom.functions.sql import case_when, literal
from starloom.operators.frames import aggregate, with_columns, observe_metrics, project
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.sources.scratch import stage

Point = Sequence[float]

NUM_CLUSTERS = 3

# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.005

_FEATURE_COLUMNS = {"x": "recency_days", "y": "order_count", "z": "revenue"}

# Round means to this many decimal places to suppress floating-point noise from parallel sums.
_DIGITS = 12


def build_purchase_profiles(sales: Sales) -> DataFrame:
    """Return each buyer's `recency_days` (relative to the latest sale), `order_count` and `revenue` from a staged table."""
    sold_lines = sales.rows(
        "order_status", "customer_id", "order_id", "order_date", "total_amount"
    ).filter(IS_SOLD)
    measures = {
        name: sales.catalog.measure(name) for name in ("order_count", "revenue")
    }
    buyers = aggregate(
        sold_lines, ["customer_id"], last_order="max(order_date)", **measures
    )
    buyers, observation = observe_metrics(
        buyers, day="coalesce(unix_date(max(last_order)), 0)"
    )
    buyers = stage(buyers, "buyers")
    recency_expr = f"{observation.get['day']} - unix_date(last_order)"
    return with_columns(buyers, recency_days=recency_expr).select(
        "customer_id", *_FEATURE_COLUMNS.values()
    )


def cluster_customers(profiles: DataFrame) -> DataFrame:
    """Add `cluster_no` to the profiles, numbered from 1 in descending order of mean revenue."""
    points = _standardize_features(profiles)
    clusters = _summarize_clusters(
        with_columns(points, cluster=revenue_segment("revenue"), distance="0D")
    )
    if not clusters:
        return with_columns(profiles, cluster_no="1")
    cost = math.inf
    centroids = [cluster["centre"] for cluster in clusters]
    while True:
        assignments = _assign_clusters(points, centroids)
        clusters = _summarize_clusters(assignments)
        previous_cost = cost
        cost = sum(cluster["cost"] for cluster in clusters)
        extra_centroids = (
            _pick_next_centroid(assignments, clusters)
            if len(clusters) < NUM_CLUSTERS
            else []
        )
        if not extra_centroids and cost >= previous_cost * (1 - TOLERANCE):
            break
        centroids = [cluster["centre"] for cluster in clusters] + extra_centroids
    ranked_clusters = sorted(
        clusters, key=lambda cluster: -cluster["revenue"] / cluster["size"]
    )
    rank_cases = {
        f"cluster = {cluster['cluster']}": str(rank)
        for rank, cluster in enumerate(ranked_clusters, 1)
    }
    return project(assignments, *profiles.columns, cluster_no=case_when(rank_cases))


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add each feature's ln(1 + value), standardized to mean 0 and variance 1. Constant features become 0."""
    log_features = with_columns(
        profiles,
        **{axis: f"log1p({column})" for axis, column in _FEATURE_COLUMNS.items()},
    )
    moment_exprs = {
        axis: f"struct(round(avg({axis}), {_DIGITS}), round(stddev_pop({axis}), {_DIGITS}))"
        for axis in _FEATURE_COLUMNS
    }
    scaled_exprs = {
        axis: f"({axis} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for axis, (mean, stddev) in zip(
            _FEATURE_COLUMNS, aggregate(log_features, **moment_exprs).first()
        )
    }
    return with_columns(log_features, **scaled_exprs)


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of each point's nearest centroid as `cluster`, and the squared `distance` to it."""
    distance_exprs = {
        f"to_{index}": " + ".join(
            f"pow({axis} - {literal(value)}, 2)"
            for axis, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for index, centroid in enumerate(centroids)
    }
    distances = with_columns(
        with_columns(points, **distance_exprs),
        distance=f"array_min(array({', '.join(distance_exprs)}))",
    )
    return with_columns(
        distances,
        cluster=case_when(
            {
                f"{name} = distance": str(index)
                for index, name in enumerate(distance_exprs)
            }
        ),
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    centroid_expr = f"array({', '.join(f'round(avg({axis}), {_DIGITS})' for axis in _FEATURE_COLUMNS)})"
    aggregations = {
        "centre": centroid_expr,
        "size": "count(*)",
        "cost": "sum(distance)",
        "revenue": "sum(revenue)",
    }
    return sorted(aggregate(assignments, ["cluster"], **aggregations).collect())


def _pick_next_centroid(assignments: DataFrame, clusters: Sequence[Row]) -> list[Point]:
    """Pick an outlier to seed another cluster. Return an empty list if no cluster has two distinct points."""
    point_expr = f"array({', '.join(_FEATURE_COLUMNS)})"
    extremes = aggregate(
        assignments,
        ["cluster"],
        lowest=f"min({point_expr})",
        highest=f"max({point_expr})",
    ).filter("lowest != highest")
    centroids = {cluster["cluster"]: cluster["centre"] for cluster in clusters}
    outliers = [
        (math.dist(point, centroids[cluster_id]), point)
        for cluster_id, *points in extremes.collect()
        for point in points
    ]
    return [max(outliers)[1]] if outliers else []
