"""Dashboard labels for customer segments, alert levels and amounts."""

from starloom.functions.sql import case_when, case_label

SEGMENTS = ("Gold", "Silver", "Bronze")

# Minimum customer revenue for the Gold and Silver segments.
GOLD_REVENUE_THRESHOLD = 15000
SILVER_REVENUE_THRESHOLD = 5000

# Return rate thresholds in percent. Red is exclusive and orange is inclusive.
RED_ALERT_THRESHOLD = 5
ORANGE_ALERT_THRESHOLD = 3


def revenue_segment(
    revenue: str,
    gold: int | str = GOLD_REVENUE_THRESHOLD,
    silver: int | str = SILVER_REVENUE_THRESHOLD,
) -> str:
    """Classify revenue as 'Gold', 'Silver' or 'Bronze' using inclusive thresholds (numbers or expressions)."""
    return case_label(
        {"Gold": f"{revenue} >= {gold}", "Silver": f"{revenue} >= {silver}"}, "Bronze"
    )


def alert_level(returned: str, out_of: str = "100") -> str:
    """Map the return rate `returned / out_of` to an alert level, comparing without rounding."""
    return case_label(
        {
            "Rouge": f"{returned} * 100 > {RED_ALERT_THRESHOLD} * {out_of}",
            "Orange": f"{returned} * 100 >= {ORANGE_ALERT_THRESHOLD} * {out_of}",
        },
        "Vert",
    )


def alert_badge(rate_percent: str) -> str:
    """Format the alert level with its rate, e.g. 'Orange - 4.0%'."""
    return f"concat({alert_level(rate_percent)}, ' - ', {_format_decimal(rate_percent, 1)}, '%')"


def compact_amount(amount: str) -> str:
    """Format an amount in millions ('12.30 M'), in thousands ('4.5 K') or as an integer."""
    return case_when(
        {
            f"{amount} >= 1000000": f"concat({_format_decimal(f'{amount} * 0.000001', 2)}, ' M')",
            f"{amount} >= 1000": f"concat({_format_decimal(f'{amount} * 0.001', 1)}, ' K')",
        },
        _format_decimal(amount, 0),
    )


def _format_decimal(number: str, scale: int) -> str:
    return f"string(CAST({number} AS DECIMAL(28,{scale})))"
