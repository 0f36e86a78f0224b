"""Named additive and non-additive measures that can be queried by any dimensions."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.numbers import ratio
from starloom.operators.frames import aggregate, with_columns

# A sequence of catalog names, or a mapping from output alias to catalog name.
Names = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class AggregateMeasure:
    """An aggregate over fact rows. It is additive if the totals of disjoint groups may be summed."""

    sql: str
    kind: str = "BIGINT"
    additive: bool = True


@dataclass(frozen=True)
class RatioMeasure:
    """A ratio of two named measures, such as a rate or average, scaled by `factor` and rounded to two decimals."""

    numerator: str
    denominator: str
    factor: int = 1


@dataclass(frozen=True)
class MeasureCatalog:
    """The queryable fields of a fact table: its `columns`, the `dimensions` derived from them, and `measures`."""

    columns: Collection[str]
    dimensions: Mapping[str, str]
    measures: Mapping[str, AggregateMeasure | RatioMeasure]

    def dimension(self, name: str) -> str:
        """Return the SQL expression for a column or derived dimension."""
        if name not in self.columns and name not in self.dimensions:
            raise ValueError(
                f"Unknown dimension {name!r}; choose from {sorted([*self.columns, *self.dimensions])}"
            )
        return self.dimensions.get(name, name)

    def measure(self, name: str, from_summary: bool = False) -> str:
        """Return the SQL aggregate that computes a measure from fact rows or from a finer-grained summary."""
        if name not in self.measures:
            raise ValueError(
                f"Unknown measure {name!r}; choose from {sorted(self.measures)}"
            )
        measure = self.measures[name]
        if isinstance(measure, RatioMeasure):
            numerator = self.measure(measure.numerator, from_summary)
            return ratio(
                f"{numerator} * {measure.factor}",
                self.measure(measure.denominator, from_summary),
            )
        if from_summary and not measure.additive:
            raise ValueError(
                f"Measure {name!r} doesn't add up; compute it from the fact rows"
            )
        return (
            f"CAST({f'sum({name})' if from_summary else measure.sql} AS {measure.kind})"
        )

    def dimensions_in(self, condition: str) -> dict[str, str]:
        """Map each derived dimension referenced in a SQL condition to its expression."""
        return {
            name: self.dimension(name)
            for name in _referenced_names(self.dimensions, [condition])
        }

    def columns_in(self, expressions: Iterable[str]) -> list[str]:
        """Return the fact columns referenced by the expressions."""
        return _referenced_names(self.columns, expressions)

    def columns_for(self, measures: Names, by: Names, where: str) -> set[str]:
        """Return the fact columns required by a query."""
        query_exprs = [
            *map(self.measure, to_alias_map(measures).values()),
            *map(self.dimension, to_alias_map(by).values()),
        ]
        return set(
            self.columns_in([where, *self.dimensions_in(where).values(), *query_exprs])
        )

    def summarize(self, df: DataFrame, measures: Names, by: Names = ()) -> DataFrame:
        """Compute the measures for each group present in the given fact rows."""
        group_exprs = {
            alias: self.dimension(name) for alias, name in to_alias_map(by).items()
        }
        measure_exprs = {
            alias: self.measure(name) for alias, name in to_alias_map(measures).items()
        }
        return aggregate(
            with_columns(df, **group_exprs), list(group_exprs), **measure_exprs
        )

    def roll_up(
        self, summary: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Roll a summary up to a coarser grain: sum additive measures, recompute ratios and raise on anything else."""
        return aggregate(
            summary,
            by,
            **{name: self.measure(name, from_summary=True) for name in measures},
        )


class FactView(ABC):
    """A view of a fact table and its dimension attributes that performs only the joins a query needs."""

    catalog: MeasureCatalog

    @abstractmethod
    def rows(self, *columns: str) -> DataFrame:
        """Return all fact rows with only the given catalog columns."""

    def summarize(
        self, measures: Names, by: Names = (), where: str = "true"
    ) -> DataFrame:
        """Compute the measures for each group present in the rows that match the SQL condition `where`."""
        df = self.rows(*sorted(self.catalog.columns_for(measures, by, where)))
        return self.catalog.summarize(
            with_columns(df, **self.catalog.dimensions_in(where)).filter(where),
            measures,
            by,
        )


def to_alias_map(names: Names) -> Mapping[str, str]:
    """Normalize `names` to a mapping from output alias to catalog name."""
    return names if isinstance(names, Mapping) else {name: name for name in names}


def _referenced_names(names: Iterable[str], expressions: Iterable[str]) -> list[str]:
    tokens = set(re.findall(r"\w+", " ".join(expressions).lower()))
    return [name for name in names if name in tokens]
