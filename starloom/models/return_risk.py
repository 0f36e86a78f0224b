"""Logistic model of the probability that a sold order line is returned, fitted one attribute at a time."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, with_columns, observe_metrics, project
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage

INPUT_COLUMNS = ("category", "sub_category", "payment_method", "discount_rate")

# Each attribute is fitted to the residuals of the previous ones, so coarser attributes come first.
ATTRIBUTES = {
    "category": "category",
    "sub_category": "sub_category",
    "discount_band": "int(round(discount_rate * 20))",
    "payment_method": "payment_method",
}

# Precision of the normal prior on each effect, which shrinks rare values toward their predicted rate.
PRIOR_PRECISION = 2.0

# Scores are rounded to this many decimal places, which bounds the number of steps in the ROC curve.
SCORE_DIGITS = 5


@dataclass(frozen=True)
class ReturnRisk:
    """A fitted model: a base rate plus, for each attribute, a table of log-odds effects by value.

    The effect tables are never collected to the driver, so attributes can have any cardinality.
    """

    base_rate: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, lines: DataFrame) -> "ReturnRisk":
        """Fit on lines with `INPUT_COLUMNS` and `is_returned`. Return a constant model if either class is absent.

        Lines are pre-aggregated by attribute values, so the input is scanned only once.
        """
        grouped_counts = aggregate(
            with_columns(lines, **ATTRIBUTES),
            list(ATTRIBUTES),
            lines="count(*)",
            returned="sum(is_returned)",
        )
        grouped_counts, totals = observe_metrics(
            grouped_counts,
            lines="coalesce(sum(lines), 0)",
            returned="coalesce(sum(returned), 0)",
        )
        grouped_counts = stage(grouped_counts, "return_cells")
        line_count = totals.get["lines"]
        returned_count = totals.get["returned"]
        if returned_count in (0, line_count):
            return cls((returned_count + 1) / (line_count + 2), {})
        model = cls(returned_count / line_count, {})
        for attribute in ATTRIBUTES:
            effects = stage(
                _effects(model._with_probability(grouped_counts), attribute),
                "return_effects",
            )
            model = replace(model, effects={**model.effects, attribute: effects})
        return model

    def summary(self) -> dict[str, float]:
        """Return the model parameters to record in the run log."""
        return {"base_rate": self.base_rate}

    def score(self, lines: DataFrame) -> DataFrame:
        """Add a `return_probability` column with values strictly between 0 and 1."""
        return self._with_probability(with_columns(lines, **ATTRIBUTES)).select(
            *lines.columns, "return_probability"
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        df = with_columns(
            df, log_odds=literal(math.log(self.base_rate / (1 - self.base_rate)))
        )
        for attribute, effects in self.effects.items():
            df = with_columns(
                skew_aware_join(df, effects, attribute),
                log_odds="log_odds + coalesce(effect, 0D)",
            ).drop("effect")
        epsilon = 10**-SCORE_DIGITS
        clipped_probability = f"greatest({literal(epsilon)}, least(1 / (1 + exp(-log_odds)), {literal(1 - epsilon)}))"
        return with_columns(
            df, return_probability=f"round({clipped_probability}, {SCORE_DIGITS})"
        )

    def evaluate(self, scored: DataFrame) -> dict[str, float | None]:
        """Compute ROC AUC and log loss for the scored lines, plus the base rate's log loss as a baseline."""
        outcome_aggs = {
            "returned": "double(sum(is_returned))",
            "kept": "double(sum(1 - is_returned))",
        }
        roc_steps = aggregate(scored, ["return_probability"], **outcome_aggs)
        roc_steps = with_columns(
            roc_steps, kept_up_to="sum(kept) OVER (ORDER BY return_probability)"
        )

        def log_loss(probability: str) -> str:
            return f"-sum(returned * ln({probability}) + kept * ln(1 - {probability})) / sum(returned + kept)"

        metrics = aggregate(
            roc_steps,
            scored_lines="bigint(coalesce(sum(returned + kept), 0))",
            area_under_roc="try_divide(sum(returned * (kept_up_to - kept / 2)), sum(returned) * sum(kept))",
            log_loss=log_loss("return_probability"),
            base_rate_log_loss=log_loss(literal(self.base_rate)),
        )
        return metrics.first().asDict()


def _effects(scored_counts: DataFrame, attribute: str) -> DataFrame:
    """Compute the log-odds difference between the smoothed and predicted return rates for each attribute value."""
    # Sum as decimals so the result is independent of row order and the fit is deterministic.
    expected_rate = f"double(sum(lines * CAST(return_probability AS DECIMAL(6,{SCORE_DIGITS})))) / sum(lines)"
    value_stats = aggregate(
        scored_counts,
        [attribute],
        expected=expected_rate,
        n_lines="sum(lines)",
        returned="sum(returned)",
    )
    with_prior = with_columns(
        value_stats,
        prior_lines=f"{literal(PRIOR_PRECISION)} / (expected * (1 - expected))",
    )
    smoothed = with_columns(
        with_prior, rate="(returned + prior_lines * expected) / (n_lines + prior_lines)"
    )
    return project(
        smoothed,
        attribute,
        effect="ln(rate / (1 - rate)) - ln(expected / (1 - expected))",
    )
