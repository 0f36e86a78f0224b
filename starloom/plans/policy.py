"""Business settings shared by both warehouses."""

from datetime import date
from decimal import Decimal

# Reference date for age calculations and the effective date of new dimension versions.
AS_OF = date(2026, 5, 26)

HOME_CITY = "Zelmara"
COUNTRY = "Maroc"

# Ratio of the VAT-inclusive price to the net price.
VAT_FACTOR = Decimal("1.20")

# A delivery that takes longer than this is late.
LATE_AFTER_DAYS = 3

# First and last day of Ramadan, by year.
RAMADAN = {
    2024: (date(2024, 3, 10), date(2024, 4, 9)),
    2025: (date(2025, 3, 1), date(2025, 3, 30)),
    2026: (date(2026, 2, 18), date(2026, 3, 19)),
}

# Public holidays flagged in the date dimension.
HOLIDAYS = tuple(date.fromisoformat(day) for day in """
        2024-01-01 2024-01-11 2024-05-01 2024-07-30 2024-08-14 2024-11-06 2024-11-18
        2025-01-01 2025-01-11 2025-05-01 2025-07-30 2025-08-14 2025-11-06 2025-11-18
        2026-01-01 2026-01-11 2026-05-01
    """.split())

# Rows that landed before this date form the initial load of the history tables; later rows are merged in.
HISTORY_CUTOVER = date(2026, 1, 1)
