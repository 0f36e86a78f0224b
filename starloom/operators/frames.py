"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import Value, literal, record


def project(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the `kept` columns, followed by the columns computed from `exprs`."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in exprs.items())
    )


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add the columns computed from `exprs`, replacing any of the same name in place."""
    return (
        rows.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
        if exprs
        else rows
    )


def aggregate(rows: DataFrame, by: Sequence[str] = (), /, **exprs: str) -> DataFrame:
    """Compute the aggregates in `exprs` per group, or as a single row if `by` is empty."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in exprs.items())
    )


def explode_variants(
    rows: DataFrame, variants: Iterable[Mapping[str, str]], kept: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per variant, with the variant's columns followed by the `kept` columns."""
    return rows.selectExpr(f"inline(array({', '.join(map(record, variants))}))", *kept)


def unpivot_aggregates(
    rows: DataFrame, name_column: str, value_column: str, metrics: Mapping[str, str]
) -> DataFrame:
    """Compute several aggregates in one pass and unpivot them to one row per metric."""
    totals = aggregate(rows, **metrics)
    return explode_variants(
        totals,
        ({name_column: literal(name), value_column: f"`{name}`"} for name in metrics),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Build a small DataFrame from literals inlined in the query plan, so no Python worker is needed."""
    values = [f"({', '.join(map(literal, row))})" for row in rows]
    placeholder = f"({', '.join('NULL' for _ in schema)}) LIMIT 0"
    columns = ", ".join(
        f"CAST(col{i} AS {data_type}) AS `{name}`"
        for i, (name, data_type) in enumerate(schema.items(), 1)
    )
    return spark.sql(f"SELECT {columns} FROM VALUES {', '.join(values) or placeholder}")


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects `metrics` during its first action."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS `{name}`") for name, sql in metrics.items()),
        ),
        observation,
    )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the DataFrame and a function that returns its row count once it has been written."""
    rows, observation = observe_metrics(rows, row_count="count(*)")
    return rows, lambda: observation.get["row_count"]
