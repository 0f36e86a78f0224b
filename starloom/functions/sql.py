"""Helpers for building Spark SQL literals and expressions from Python values."""

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

Value = str | bool | int | float | Decimal | date | None


def literal(value: Value) -> str:
    """Render a value as a SQL literal, escaping strings so they are safe to embed."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark would expand ${name} as a variable even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return str(value)


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def case_when(branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression returning the result of the first true condition, or `default`."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def case_label(conditions: Mapping[str, str], default: str | None = None) -> str:
    """Build a CASE expression returning the first label whose condition is true, or `default`."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {literal(default)} END"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
