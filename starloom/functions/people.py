"""Expressions for names, email addresses, phone numbers and ages."""

from collections.abc import Mapping
from datetime import date

from starloom.functions.dates import date_key
from starloom.functions.sql import case_label, literal, matches
from starloom.functions.text import UNKNOWN, trim

# Regex for a well-formed email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def is_well_formed_email(email: str) -> str:
    """Check whether the entire string matches `EMAIL_PATTERN`."""
    return matches(email, EMAIL_PATTERN)


def is_plausible_email(email: str) -> str:
    """Check whether the string contains an '@' and a '.' after the last '@'; false for null."""
    return f"coalesce(contains({email}, '@') AND contains(substring_index({email}, '@', -1), '.'), false)"


def extract_phone_digits(phone: str) -> str:
    """Extract the ASCII digits of a phone number, preserving leading zeros; null if there are no digits."""
    return f"nullif(regexp_replace({phone}, '[^0-9]+', ''), '')"


def full_name(first_name: str, last_name: str) -> str:
    """Join the first and last name with a space and trim the result. Nulls are treated as empty."""
    return trim(f"concat_ws(' ', {first_name}, {last_name})")


def age_in_years(birth_date: str, as_of: date) -> str:
    """Return the age in completed years at `as_of`. A 29 February birthday falls on 1 March in non-leap years."""
    return f"floor(({date_key(literal(as_of))} - {date_key(birth_date)}) / 10000)"


def age_in_365_day_years(birth_date: str, as_of: date) -> str:
    """Return the age at `as_of` as elapsed days divided by 365, rounded down, with no leap year adjustment."""
    return f"CAST(floor(datediff({literal(as_of)}, {birth_date}) / 365) AS INT)"


def age_band(age: str, bands: Mapping[str, int | None]) -> str:
    """Return the first band whose upper bound (None if unbounded) is at least `age`; 'Unknown' for null."""
    conditions = {
        name: f"{age} IS NOT NULL" if max_age is None else f"{age} <= {max_age}"
        for name, max_age in bands.items()
    }
    return case_label(conditions, UNKNOWN)
