"""Expressions for parsing mixed-format dates and deriving calendar attributes."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from starloom.functions.sql import case_when, literal, matches
from starloom.functions.text import PADDING_PATTERN

# Inclusive (start, end) date range.
Period = tuple[date, date]

# Supported date formats by id. Strings that match both 2 and 3 are parsed as day-first.
DATE_FORMATS = {
    1: "{year}-{month}-{day}",
    2: "{day}/{month}/{year}",
    3: "{month}/{day}/{year}",
    4: "{day}-{month}-{year}",
    5: "{year}/{month}/{day}",
    6: "{month_name} +{day} +{year}",
    7: "{day} +{month_name} +{year}",
    8: r"(?=\d{{4}}-\d\d-\d\d){year}-{month}-{day}[T ]{time}",
}
ALL_FORMATS = tuple(DATE_FORMATS)

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_FIELD_PATTERNS = {
    "year": r"((?!0000)\d{4})",
    "month": r"(1[0-2]|0?[1-9])",
    "month_name": r"[A-Za-z]{3}",
    "day": r"(\d\d?)",
    "time": rf"{_HOUR_PATTERN}:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_PATTERN}(?::?[0-5]\d)?)?",
}
_ISO_DATE_PATTERN = r"[1-9]\d{3}-\d\d-\d\d"
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = ",".join(month[:3].lower() for month in _MONTHS)


def _build_date_pattern(formats: Sequence[int]) -> str:
    return f"{PADDING_PATTERN}(?:{'|'.join(DATE_FORMATS[fmt].format(**_FIELD_PATTERNS) for fmt in formats)}){PADDING_PATTERN}"


def _normalize_date_string(
    text: str, formats: Sequence[int], month: str | None = None
) -> str:
    """Rewrite a string matching one of `formats` as year-month-day. Other strings get an empty year and day.

    Each format has its own capture groups in a combined regex. Groups of unmatched formats are
    empty, so all groups for a field can simply be concatenated.
    """
    fields = [
        field
        for fmt in formats
        for field in re.findall(r"{(year|month|day)}", DATE_FORMATS[fmt])
    ]

    def build_group_refs(field_name: str) -> str:
        return literal(
            "".join(
                f"${index}"
                for index, field in enumerate(fields, 1)
                if field == field_name
            )
        )

    pattern = literal(rf"^(?:{_build_date_pattern(formats)}\z|(?s:.*))")
    parts = (
        build_group_refs("year"),
        month or build_group_refs("month"),
        build_group_refs("day"),
    )
    return f"regexp_replace({text}, {pattern}, concat_ws('-', {', '.join(parts)}))"


def parse_date(text: str, formats: Sequence[int] = ALL_FORMATS) -> str:
    """Parse the trimmed text with the first matching format; null if none matches or the date is invalid.

    The text is normalized with a regex and then cast. Trying `to_date` with each format in turn would
    cost an exception per failed attempt.
    """
    month_name_formats = [fmt for fmt in formats if "month_name" in DATE_FORMATS[fmt]]
    numeric_formats = [fmt for fmt in formats if fmt not in month_name_formats]
    candidates = []
    if numeric_formats:
        normalized = _normalize_date_string(text, numeric_formats)
        candidates.append(
            f"IF({matches(text, _ISO_DATE_PATTERN)}, {text}, {normalized})"
            if 1 in formats
            else normalized
        )
    if month_name_formats:
        month = f"string(find_in_set(lower(regexp_extract({text}, '[A-Za-z]+', 0)), '{_SHORT_MONTHS}'))"
        candidates.append(_normalize_date_string(text, month_name_formats, month))
    return f"coalesce({', '.join(f'try_cast({candidate} AS DATE)' for candidate in candidates)})"


def detect_date_format(text: str, formats: Sequence[int] = ALL_FORMATS) -> str:
    """Return the id of the first matching format, whether or not the date is valid."""
    return case_when(
        {matches(text, _build_date_pattern([fmt])): str(fmt) for fmt in formats}
    )


def date_key(day: str) -> str:
    """Return the date as a yyyymmdd integer key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def month_key(day: str) -> str:
    """Return the date's month as a yyyymm integer key."""
    return f"(year({day}) * 100 + month({day}))"


def month_name(day: str) -> str:
    """Return the full English name of the date's month."""
    return f"elt(month({day}), {', '.join(map(literal, _MONTHS))})"


def month_label(day: str) -> str:
    """Format the date's month, e.g. '2025-03'."""
    return f"date_format({day}, 'yyyy-MM')"


def quarter_label(day: str) -> str:
    """Format the date's quarter, e.g. '2025-Q1'."""
    return f"concat(lpad(string(year({day})), 4, '0'), '-Q', string(quarter({day})))"


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"


def in_periods(day: str, periods: Iterable[Period]) -> str:
    """Check whether the date falls within any of the periods."""
    predicates = [
        f"{day} >= {literal(start)} AND {day} <= {literal(end)}"
        for start, end in periods
    ]
    return f"({' OR '.join(predicates) or 'false'})"
