"""Data quality rules, defined once and used to produce both the clean rows and the issue log."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starloom.functions.sql import case_label, literal
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import skew_aware_join


@dataclass(frozen=True)
class Rule:
    """A data quality rule that reports `issue` for rows matching the SQL condition `when`.

    `details` describes the issue in the log. A correction rule can specify replacement column values in `repair`.
    """

    issue: str
    when: str
    details: str
    repair: Mapping[str, str] = field(default_factory=dict)

    def repaired(self, column: str) -> str:
        """Return a SQL expression for the column's value after this correction."""
        return f"IF({self.when}, {self.repair[column]}, {column})"


@dataclass(frozen=True)
class RuleSet:
    """Cleaning rules for one table. For each `key`, the first row that matches no removal rule is kept.

    Later rows are reported as duplicates under the issue `repeat`. Earlier rows are reported under the first
    removal rule they match. Removal conditions must never evaluate to null, and one must cover null keys.
    """

    key: str
    repeat: str
    removals: tuple[Rule, ...]
    corrections: tuple[Rule, ...] = ()

    @property
    def is_valid(self) -> str:
        """SQL condition that is true for rows matching no removal rule."""
        return " AND ".join(f"NOT ({rule.when})" for rule in self.removals)

    @property
    def first_defect(self) -> str:
        """SQL expression for the issue of the first matching removal rule, or null if none matches."""
        return case_label({rule.issue: rule.when for rule in self.removals})

    @property
    def flags(self) -> list[str]:
        """The flag columns added by `correct`, each named after its correction rule's issue."""
        return [rule.issue for rule in self.corrections]

    @property
    def explanations(self) -> dict[str, str]:
        """Mapping from each issue to its description."""
        duplicate_details = {
            self.repeat: f"an earlier row with this {self.key} was kept"
        }
        return duplicate_details | {
            rule.issue: rule.details for rule in self.removals + self.corrections
        }

    def survivors(self, df: DataFrame) -> DataFrame:
        """Return the first valid row for each key."""
        return first_per_key(df.filter(self.is_valid), [self.key])

    def correct(self, df: DataFrame) -> DataFrame:
        """Apply the corrections in order. Each adds a flag column that is true for the rows it matched."""
        for rule in self.corrections:
            df = with_columns(
                df,
                **{rule.issue: rule.when},
                **{name: rule.repaired(name) for name in rule.repair},
            )
        return df

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop invalid rows, deduplicate by key and apply the corrections."""
        return self.correct(self.survivors(df))

    def judge(
        self, df: DataFrame, survivors: DataFrame, defect: str | None = None
    ) -> DataFrame:
        """Add a `removal` column with each row's rejection reason, or null for rows in `survivors`.

        `defect` names a column holding a precomputed `first_defect`, if the rows were stored with one.
        """
        kept_row_numbers = project(survivors, self.key, kept_row_no="row_no")
        removal_reason = f"IF(row_no > kept_row_no, {literal(self.repeat)}, {defect or self.first_defect})"
        return project(
            skew_aware_join(df, kept_row_numbers, self.key),
            *df.columns,
            removal=removal_reason,
        )
