import random
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from starloom.functions import dates, labels, numbers, people, text
from starloom.functions.sql import literal, is_in
from tests.support import evaluate


def assert_maps(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, x=list(expected)))) == expected
    )


def test_parses_all_supported_date_formats(spark):
    format_id_by_input = {
        "2025-3-7": 1,
        "\t2025-03-07\xa0": 1,
        "07/03/2025": 2,
        "7-3-2025": 4,
        "2025/03/07": 5,
        "MAR  7   2025": 6,
        " 07 mar 2025\n": 7,
        "2025-03-07T23:59": 8,
        "2025-03-07 23:59:59.123-11:00": 8,
        "2025-03-07T00:00:00Z": 8,
    }
    assert_maps(
        spark,
        dates.parse_date("x"),
        dict.fromkeys(format_id_by_input, date(2025, 3, 7)),
    )
    assert_maps(
        spark, dates.detect_date_format("x"), format_id_by_input | {"03/27/2025": 3}
    )


def test_invalid_or_incomplete_dates_parse_to_null(spark):
    invalid_inputs = [
        *(
            None,
            "",
            " ",
            "hier",
            "2025",
            "2025-03",
            "07/25",
            "20250307",
            "25-03-07",
            "12025-03-07",
            "+2025-03-07",
        ),
        *(
            "31/02/2025",
            "13/13/2025",
            "03-27-2025",
            "2025-02-29",
            "0000-01-01",
            "1500-02-29",
            "Foo 7 2025",
        ),
        *(
            "March 7 2025",
            "Mar\t7 2025",
            "2025-03/07",
            "٢٠٢٥-03-07",
            "2025-03-07\nx",
            "x\n2025-03-07",
        ),
        *(
            "2025-03-07T24:00",
            "2025-03-07T10",
            "2025-3-7 10:00",
            "2025-03-07 10:00:60",
            "2025-03-07 noon",
        ),
    ]
    assert_maps(spark, dates.parse_date("x"), dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    "forms", [(1, 2, 3, 4, 5, 6, 7), (1, 2, 3, 4, 6), (3, 2), (7,)]
)
def test_parse_date_matches_strptime_in_format_order(spark, forms):
    formats = {
        1: "%Y-%m-%d",
        2: "%d/%m/%Y",
        3: "%m/%d/%Y",
        4: "%d-%m-%Y",
        5: "%Y/%m/%d",
        6: "%b %d %Y",
        7: "%d %b %Y",
    }

    def parse_with_strptime(raw):
        for format_id in forms:
            try:
                return datetime.strptime(raw, formats[format_id]).date()
            except ValueError:
                continue
        return None

    choice = random.Random(1).choice
    templates = [
        "{y}-{a}-{b}",
        "{a}/{b}/{y}",
        "{a}-{b}-{y}",
        "{y}/{a}/{b}",
        "{m} {a} {y}",
        "{a} {m} {y}",
    ]
    parts = [
        f"{number:0{width}d}"
        for number in (0, 1, 2, 4, 11, 12, 13, 28, 29, 30, 31, 32)
        for width in (1, 2)
    ]
    years = ["0001", "1582", "1900", "2000", "2024", "2025", "9999"]
    months = ["Jan", "FEB", "apr", "Dec", "Foo"]
    inputs = {
        choice(templates).format(
            y=choice(years), a=choice(parts), b=choice(parts), m=choice(months)
        )
        for _ in range(3000)
    }
    assert_maps(
        spark,
        dates.parse_date("x", forms),
        {raw: parse_with_strptime(raw) for raw in inputs},
    )


def test_calendar_labels(spark):
    expected = {date(2025, 3, 8): (20250308, "March", "2025-03", "2025-Q1", True)}
    functions = (
        dates.date_key,
        dates.month_name,
        dates.month_label,
        dates.quarter_label,
        dates.is_weekend,
    )
    assert_maps(
        spark, f"struct({', '.join(function('x') for function in functions)})", expected
    )


def test_numbers_are_parsed_leniently(spark):
    valid_cases = {
        "2": "2",
        "+2.": "2",
        "-.5": "-0.5",
        " 1e3\xa0": "1000",
        "1.E-2": "0.01",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "99999999.99994": "99999999.9999",
        "0." + "3" * 60: "0.3333",
        "0" * 60 + "7": "7",
        "1e0000000002": "100",
        "1e-0000000002": "0.01",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "e3",
        "1e",
        "--1",
        "deux",
        "12,50",
        "99 dh",
        "NaN",
        "Infinity",
        "1d",
        "٣",
        "1 2",
    ]
    overflow_inputs = ["99999999.99995", "1e8", "1e40", "1e2147483647", "9" * 60]
    expected = {
        raw: Decimal(value) for raw, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs + overflow_inputs)
    assert_maps(spark, numbers.parse_number("x"), expected)


def test_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(2)
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (5, 0),
        (10**16 - 1, 2 * 10**18),
        (10**15, 3),
    ]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([8, 40, 200, 3, 7001]))
        for _ in range(500)
    ]

    def compute_expected_ratio(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        return (
            Decimal(
                int(abs(quotient) * 100 + Fraction(1, 2)) * (1 if quotient > 0 else -1)
            )
            / 100
        )

    numerators, denominators = zip(*pairs)
    expected = [
        compute_expected_ratio(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(spark, numbers.ratio("a", "b"), a=numerators, b=denominators)
        == expected
    )


def test_match_key_agrees_with_unicode_decomposition(spark):
    inputs = [
        "  Aïn-VORZEL\xa0",
        "Tiskai\u0308a",
        "in_Transit",
        "a  b",
        "a\xa0b",
        "Quénaﬁr",
        "ＯＫ",
        "İ",
        "Łø",
        "",
    ]

    def normalize_key(value):
        decomposed = unicodedata.normalize("NFKD", value.strip().lower())
        return (
            "".join(c for c in decomposed if not unicodedata.combining(c))
            .replace("_", " ")
            .replace("-", " ")
        )

    assert_maps(
        spark,
        text.match_key("x"),
        {value: normalize_key(value) for value in inputs} | {None: None},
    )


def test_blank_strings_fall_back_to_default(spark):
    blank_cases = dict.fromkeys([None, "", text.WHITE_SPACE], "Unknown")
    assert_maps(
        spark,
        text.trim_or_default("x"),
        blank_cases | {"\u2003à b\r\n": "à b", "\u200b": "\u200b"},
    )


def test_only_exact_null_markers_become_null(spark):
    unchanged_cases = {value: value for value in (" NA", "na", " ", "NONE", "0")}
    assert_maps(
        spark,
        text.marker_to_null("x"),
        dict.fromkeys([None, *text.NULL_MARKERS]) | unchanged_cases,
    )


def test_standardize_term_uses_given_key_function(spark):
    vocabulary = {"completed": ("done", "livre")}
    common_cases = {"done": "completed", " DONE ": "completed", "other": "?", None: "?"}
    assert_maps(
        spark,
        text.standardize_term("x", vocabulary, "'?'"),
        common_cases | {"Livré": "completed"},
    )
    assert_maps(
        spark,
        text.standardize_term("x", vocabulary, "'?'", text.fold),
        common_cases | {"Livré": "?"},
    )


def test_lenient_and_strict_email_validation(spark):
    # Fictitious addresses mapped to (is_plausible, is_well_formed).
    expected = {
        "a.b@mail.test": (True, True),
        "a.b@mail": (False, False),
        "a@b.test@c": (False, False),
        "é@.": (True, False),
        "a@mail.test\n": (True, False),
        "mail.test": (False, False),
    }
    assert_maps(
        spark,
        f"struct({people.is_plausible_email('x')}, {people.is_well_formed_email('x')})",
        expected,
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    assert_maps(
        spark,
        people.age_in_years("x", date(2023, 2, 28)),
        {date(2000, 2, 29): 22, date(2023, 3, 1): -1},
    )
    assert_maps(
        spark,
        people.age_in_years("x", date(2023, 3, 1)),
        {date(2000, 2, 29): 23, None: None},
    )


def test_segment_and_alert_thresholds(spark):
    segments = {
        "15000": "Gold",
        "14999.99": "Silver",
        "5000": "Silver",
        "4999.99": "Bronze",
    }
    badges = {
        "5.01": "Rouge - 5.0%",
        "5.00": "Orange - 5.0%",
        "3.00": "Orange - 3.0%",
        "2.95": "Vert - 3.0%",
    }
    amounts = {
        "12345000": "12.35 M",
        "1000000": "1.00 M",
        "999999.99": "1000.0 K",
        "4450": "4.5 K",
        "999.5": "1000",
    }
    cases_by_function = {
        labels.revenue_segment: segments,
        labels.alert_badge: badges,
        labels.compact_amount: amounts,
    }
    for function, cases in cases_by_function.items():
        assert_maps(
            spark,
            function("x"),
            {Decimal(value): label for value, label in cases.items()},
        )


def test_sql_literal_escapes_special_characters(spark):
    special_strings = [
        "Côte d'Ilvane",
        "back\\slash\\",
        "'; --",
        "${name}",
        "100%_",
        "line\nbreak",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, special_strings)).first())
        == special_strings
    )
    assert_maps(spark, is_in("x", []), {"a": False})
