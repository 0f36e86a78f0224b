"""Predict delivery delay from the median delay of the most similar past deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.sql import literal, record
from starloom.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    observe_metrics,
    project,
)
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage

INPUT_COLUMNS = ("shipping_company", "delivery_region", "order_date")
FEATURES = {
    "carrier": "shipping_company",
    "region": "delivery_region",
    "weekday": "weekday(order_date)",
}

# Grouping features from most to least specific, each mapped to its minimum sample size in orders.
PEER_GROUPS = {
    ("carrier", "region", "weekday"): 40,
    ("carrier", "region"): 8,
    ("carrier",): 5,
    ("region",): 5,
}

_MIN_SIZE_BY_PEER_KEY = {
    f"to_json({record({name: FEATURES[name] for name in group_by})})": min_size
    for group_by, min_size in PEER_GROUPS.items()
}


@dataclass(frozen=True)
class DeliveryDelay:
    """A fitted model: the overall median delay in days, and a table of medians for peer groups with enough orders."""

    median: float
    medians: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame) -> "DeliveryDelay":
        """Learn from deliveries with `INPUT_COLUMNS` and `delivery_delay_days`, reading them once.

        Misread dates give delays of months; they stay as they are, since medians aren't moved by them.
        Equal delays are counted first, so a group's median needs one row per distinct delay.
        """
        group_specs = [
            {"peers": peer_key, "least": str(min_size)}
            for peer_key, min_size in (_MIN_SIZE_BY_PEER_KEY | {"'all'": 1}).items()
        ]
        exploded = explode_variants(deliveries, group_specs, ["delivery_delay_days"])
        delay_counts = aggregate(exploded, exploded.columns, orders="count(*)")
        percentiles_expr = (
            "percentile(delivery_delay_days, array(0.45, 0.5, 0.55), orders)"
        )
        eligible_groups = aggregate(
            delay_counts,
            ["peers", "least"],
            middle=percentiles_expr,
            orders="sum(orders)",
        ).filter("orders >= least")
        eligible_groups, observation = observe_metrics(
            eligible_groups,
            median="coalesce(max(IF(peers = 'all', middle[1], NULL)), 0D)",
        )
        # Average the 45th and 55th percentiles so that one order can't flip a group evenly split between two delays.
        medians = stage(
            project(
                eligible_groups, "peers", days="round((middle[0] + middle[2]) / 2, 2)"
            ),
            "delay_medians",
        )
        return cls(observation.get["median"], medians)

    def summary(self) -> dict[str, float]:
        """Return the model summary recorded in the run log."""
        return {"median": self.median}

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-negative `predicted_days` to every order, including those with unseen carriers or regions."""
        scored = with_columns(orders, predicted_days="double(NULL)")
        for peer_key in _MIN_SIZE_BY_PEER_KEY:
            scored = skew_aware_join(
                with_columns(scored, peers=peer_key), self.medians, "peers"
            )
            scored = project(
                scored, *orders.columns, predicted_days="coalesce(predicted_days, days)"
            )
        return with_columns(
            scored,
            predicted_days=f"greatest(coalesce(predicted_days, {literal(self.median)}), 0D)",
        )

    def evaluate(self, scored: DataFrame) -> dict[str, float | None]:
        """Return the mean absolute error of the scored orders and of a baseline that predicts the training median."""
        metrics = aggregate(
            scored,
            scored_orders="count(*)",
            mean_absolute_error="avg(abs(delivery_delay_days - predicted_days))",
            median_rule_error=f"avg(abs(delivery_delay_days - {literal(self.median)}))",
        )
        return metrics.first().asDict()
