"""Standardization of free-text city and region names against the curated city list."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.functions.sql import literal
from starloom.functions.text import UNKNOWN, match_key, trim, trim_or_default
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import skew_aware_join


def build_city_lookup(
    city_list: DataFrame, key_func: Callable[[str], str] = match_key
) -> DataFrame:
    """Map each distinct `city_spelling` (a normalized name or alias) to `listed_city` and `region_of_city`."""
    names = project(
        city_list,
        "row_no",
        name=_explode_name_and_aliases("nom_ville_standard", "alias_ville"),
        listed_city="nom_ville_standard",
        region_of_city="region_admin",
    )
    return _deduplicate_by_spelling(names, "city_spelling", key_func)


def build_region_lookup(
    city_list: DataFrame, key_func: Callable[[str], str] = match_key
) -> DataFrame:
    """Map each distinct `region_spelling` (a normalized name or alias) to `listed_region`."""
    names = project(
        city_list,
        "row_no",
        name=_explode_name_and_aliases("region_admin", "alias_region"),
        listed_region="region_admin",
    )
    return _deduplicate_by_spelling(names, "region_spelling", key_func)


def standardize_locations(
    df: DataFrame,
    city_list: DataFrame,
    city_column: str = "city",
    region_column: str = "region",
) -> DataFrame:
    """Replace cities and regions with their standard names, resolving aliases and ignoring case and accents.

    Unmatched values are only trimmed. A missing region is inferred from the city, and anything still
    missing defaults to 'Unknown'. A region that conflicts with its city is not corrected.
    """
    city_lookup = build_city_lookup(city_list)
    region_lookup = build_region_lookup(city_list)
    keyed = with_columns(
        df,
        city_spelling=match_key(city_column),
        region_spelling=match_key(region_column),
    )
    joined = skew_aware_join(
        skew_aware_join(keyed, city_lookup, "city_spelling"),
        region_lookup,
        "region_spelling",
    )
    original_region = (
        f"IF(region_spelling = 'unknown', NULL, nullif({trim(region_column)}, ''))"
    )
    standardized_exprs = {
        city_column: f"coalesce(listed_city, {trim_or_default(city_column)})",
        region_column: f"coalesce(listed_region, {original_region}, region_of_city, {literal(UNKNOWN)})",
    }
    return project(
        joined, **{name: standardized_exprs.get(name, name) for name in df.columns}
    )


def _explode_name_and_aliases(name_column: str, aliases_column: str) -> str:
    return f"explode(array_prepend(coalesce({aliases_column}, array()), {name_column}))"


def _deduplicate_by_spelling(
    names: DataFrame, spelling_column: str, key_func: Callable[[str], str]
) -> DataFrame:
    keyed = project(
        names.filter(f"{trim('name')} != ''"),
        "* EXCEPT (name)",
        **{spelling_column: key_func("name")},
    )
    # The hand-curated city list is small, so coalesce it to one partition to avoid a shuffle.
    return first_per_key(keyed.coalesce(1), [spelling_column]).drop("row_no")
