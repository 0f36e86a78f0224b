"""Expressions for trimming, null handling and normalized matching of free text."""

from collections.abc import Callable, Mapping, Sequence

from starloom.functions.sql import literal

# Maps each canonical term to its spelling variants.
Vocabulary = Mapping[str, Sequence[str]]

UNKNOWN = "Unknown"

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Matches zero or more Unicode whitespace characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def fold(text: str) -> str:
    """Trim and lowercase the text, preserving accents."""
    return f"lower({trim(text)})"


def empty_to_null(text: str) -> str:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return f"nullif({text}, '')"


def marker_to_null(text: str) -> str:
    """Convert values that exactly match one of `NULL_MARKERS` to null."""
    is_short = f"octet_length({text}) <= {max(map(len, NULL_MARKERS))}"
    return f"IF({is_short} AND array_contains(array({', '.join(map(literal, NULL_MARKERS))}), {text}), NULL, {text})"


def trim_or_default(text: str, default: str = literal(UNKNOWN)) -> str:
    """Return the trimmed text, or the `default` expression if the text is null or blank."""
    return f"coalesce({empty_to_null(trim(text))}, {default})"


def strip_accents(text: str) -> str:
    """Apply Unicode compatibility decomposition (NFKD) and remove combining marks.

    Spark SQL has no normalization function, so this calls the ICU library that ships with Spark.
    """
    decomposed = (
        f"java_method('com.ibm.icu.text.Normalizer', 'decompose', {text}, true)"
    )
    return rf"IF({text} IS NULL, NULL, regexp_replace({decomposed}, r'\p{{M}}', ''))"


def match_key(text: str) -> str:
    """Build a match key that ignores case, accents and surrounding whitespace, and treats '_' and '-' as spaces."""
    is_ascii = f"octet_length({text}) = char_length({text})"
    normalized = f"IF({is_ascii}, {fold(text)}, {strip_accents(fold(text))})"
    return f"replace(replace({normalized}, '_', ' '), '-', ' ')"


def standardize_term(
    text: str,
    vocabulary: Vocabulary,
    default: str,
    key: Callable[[str], str] = match_key,
) -> str:
    """Look up the text's canonical term by its `key`, falling back to the `default` expression.

    Variants must be normalized keys. Most inputs match one directly, so `key` is evaluated only on a miss.
    """
    map_entries = ", ".join(
        f"{literal(variant)}, {literal(term)}"
        for term, variants in vocabulary.items()
        for variant in variants
    )
    return f"coalesce(map({map_entries})[{text}], map({map_entries})[{key(text)}], {default})"
