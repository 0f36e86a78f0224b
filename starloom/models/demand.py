"""Estimate the Ramadan lift in each category's daily demand, controlling for trend and weekends."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, with_columns, literal_table, project
from starloom.plans.ventes.dimensions import day_attributes
from starloom.plans.ventes.orders import Orders

# Maps each coefficient name to the SQL expression for its regressor.
REGRESSORS = {
    "base_level": "1",
    "daily_trend": "days_elapsed",
    "weekend_lift": f"int({day_attributes('day')['est_weekend']})",
    "ramadan_lift": f"int({day_attributes('day')['periode_ramadan']})",
}

_FIT_SCHEMA = {
    "categorie": "string",
    "day_count": "bigint",
    **dict.fromkeys([*REGRESSORS, "rmse"], "double"),
}


def compute_daily_demand(orders: Orders) -> DataFrame:
    """Return each category's `quantity` for every `day` from the first order to the last, with `days_elapsed`.

    The first aggregation leaves at most four rows (one per category) for each calendar day.
    """
    daily_sales = orders.summarize(
        {"quantity": "volume_vendu"}, {"categorie": "categorie", "day": "date_complete"}
    )
    quantity_by_day = "map_from_entries(collect_list(struct(day, quantity)))"
    categories = aggregate(
        daily_sales,
        ["categorie"],
        first_day="min(day)",
        last_day="max(day)",
        sold=quantity_by_day,
    )
    date_ranges = with_columns(
        categories, days="sequence(min(first_day) OVER (), max(last_day) OVER ())"
    )
    date_spine = date_ranges.selectExpr(
        "categorie", "sold", "posexplode(days) AS (days_elapsed, day)"
    )
    return project(
        date_spine,
        "categorie",
        "day",
        "days_elapsed",
        quantity="coalesce(sold[day], 0)",
    )


def fit_demand(demand: DataFrame) -> DataFrame:
    """Return the least squares coefficients of `REGRESSORS` and the RMSE for each category.

    Spark computes the Gram matrix of the regressors and the quantity, 25 integers per category. The
    normal equations are solved with exact fractions, so a singular system is reliably detected; its
    coefficients and RMSE are null.
    """
    terms = [
        f"CAST({term} AS DECIMAL(19,0))" for term in (*REGRESSORS.values(), "quantity")
    ]
    gram_exprs = ", ".join(
        f"array({', '.join(f'sum({a} * {b})' for b in terms)})" for a in terms
    )
    category_stats = aggregate(
        demand, ["categorie"], day_count="count(*)", products=f"array({gram_exprs})"
    ).collect()
    fits = [
        (category, n_days, *_solve_least_squares(gram_matrix, n_days))
        for category, n_days, gram_matrix in category_stats
    ]
    return literal_table(demand.sparkSession, _FIT_SCHEMA, fits)


def _solve_least_squares(
    gram_matrix: Sequence[Sequence], n_observations: int
) -> list[float | None]:
    """Solve for the coefficients and RMSE by Gauss-Jordan elimination. All values are None if the system is singular."""
    matrix = [[Fraction(value) for value in row] for row in gram_matrix]
    for i in range(len(REGRESSORS)):
        if matrix[i][i] == 0:
            return [None] * len(matrix)
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    *coefficients, residual_sum_squares = (row[-1] for row in matrix)
    return [*map(float, coefficients), math.sqrt(residual_sum_squares / n_observations)]
