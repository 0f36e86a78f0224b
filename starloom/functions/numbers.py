"""Lenient number parsing and exact decimal arithmetic for monetary amounts."""

from starloom.functions.sql import case_when, matches
from starloom.functions.text import PADDING_PATTERN

MONEY_TYPE = "DECIMAL(18,2)"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_number(text: str) -> str:
    """Parse a decimal literal such as 2, +2., -.5 or 1e3 as DECIMAL(12,4); null for anything else.

    Exponents of six or more digits are never passed to the cast, which would try to expand them.
    """
    plain_pattern = r"-?\d++\.?\d*+"
    zero_pattern = (
        rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{6,}}"
    )
    general_pattern = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})?"
    normalized = case_when(
        {
            matches(text, plain_pattern): text,
            matches(
                text, f"{PADDING_PATTERN}(?:{zero_pattern}){PADDING_PATTERN}"
            ): "'0'",
            matches(
                text, f"{PADDING_PATTERN}{general_pattern}{PADDING_PATTERN}"
            ): f"regexp_extract({text}, '[-+.0-9eE]+', 0)",
        }
    )
    return f"try_cast({normalized} AS DECIMAL(12,4))"


def truncate_to_integer(number: str) -> str:
    """Truncate the number toward zero."""
    return f"CAST({number} AS INT)"


def round_money(amount: str) -> str:
    """Round an exact amount to two decimal places, with ties away from zero (HALF_UP)."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def to_total_amount(amount: str) -> str:
    """Cast an amount to DECIMAL(28,2), wide enough for all-time totals. Null becomes 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the exact quotient rounded HALF_UP to two decimal places; null if the denominator is 0.

    Decimal division already rounds, and double rounding can push up a value just below the
    midpoint. Truncating the quotient to three decimal places first avoids this.
    """
    thousandths = f"CAST({numerator} AS DECIMAL(33,4)) * 1000 DIV ({denominator})"
    return f"IF(({denominator}) = 0, NULL, {round_money(f'({thousandths}) * 0.001')})"


def prorate(amount: str, part: str, total: str) -> str:
    """Return `amount * part / total` for two-decimal amounts, rounded like `ratio`; 0 if `total` is 0.

    Most amounts equal their total or are 0, so those cases skip the division.
    """
    fast_paths = {
        f"{total} = 0 OR {amount} = 0": round_money("0"),
        f"{amount} = {total}": round_money(part),
    }
    return case_when(fast_paths, ratio(f"{amount} * {part}", total))


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, rounded like `ratio`."""
    return ratio(f"({part}) * 100", total)


def growth_percent(current: str, previous: str) -> str:
    """Return the percentage change from `previous`; null if `previous` is null or 0."""
    return percent(f"({current}) - ({previous})", previous)
