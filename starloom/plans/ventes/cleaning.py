"""Cleaning transformations for orders, clients and product catalog entries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.dates import parse_date
from starloom.functions.numbers import parse_number
from starloom.functions.people import (
    age_band,
    is_well_formed_email,
    age_in_365_day_years,
)
from starloom.functions.sql import literal, is_in
from starloom.functions.text import (
    Vocabulary,
    fold,
    marker_to_null,
    standardize_term,
    trim_or_default,
)
from starloom.operators.dedup import last_per_key
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.operators.places import build_city_lookup
from starloom.operators.ranking import exact_median
from starloom.plans.policy import AS_OF
from starloom.sources.feed import RAW_CLIENT_COLUMNS

# Canonical values mapped to their accepted spellings (trimmed, lowercase). The raw status
# 'en_cours' is not an accepted spelling; pass a vocabulary that includes it to keep those orders.
STATUSES = {
    "livré": ("livré", "livre", "delivered", "done"),
    "annulé": ("ko", "annulé", "annule", "cancelled"),
    "en_cours": ("ok", "pending"),
    "retourné": ("returned", "retourné", "retourne"),
}
SEXES = {"m": ("m", "male", "homme", "h", "1"), "f": ("f", "female", "femme", "0")}
CATEGORIES = {
    "Electronique": ("electronique", "électronique", "electronics"),
    "Mode": ("mode", "fashion"),
    "Alimentation": ("alimentation", "food"),
}
INACTIVE_VALUES = ("0", "false", "faux", "non", "inactive", "inactif")

# Age bands mapped to their inclusive upper bound, which is one higher than the label suggests.
AGE_BANDS = {
    "<18": 18,
    "18-24": 25,
    "25-34": 35,
    "35-44": 45,
    "45-54": 55,
    "55-64": 65,
    "65+": None,
}
VALID_AGE_RANGE = (16, 100)

# Defaults for missing or unrecognized values.
UNKNOWN_STATUS = "inconnu"
UNLISTED_CITY = "Non renseignée"
UNKNOWN_COURIER_ID = "-1"
FALLBACK_PRICE = 100
FALLBACK_CREATION_DATE = date(2024, 1, 1)

# Order validation rules, in the order they are applied. None of them evaluates to null.
HAS_DATE = "date_commande IS NOT NULL"
HAS_QUANTITY = "coalesce(quantite > 0, false)"
HAS_PRICE = "coalesce(prix_unitaire > 0, false)"
IS_VALID_ORDER = f"({HAS_DATE} AND {HAS_QUANTITY} AND {HAS_PRICE})"

# Chronological sort key for sign-ups. A sign-up with an unparseable date is treated as the latest.
SIGN_UP_ORDER = ("date_inscription", "row_no")

CLIENT_COLUMNS = (
    *(
        "row_no",
        "id_client",
        "nom",
        "prenom",
        "email_norm",
        "email",
        "sexe",
        "date_naissance",
        "age",
        "tranche_age",
    ),
    *("ville", "telephone", "date_inscription", "canal_acquisition"),
)
PRODUCT_COLUMNS = (
    *(
        "row_no",
        "entry_no",
        "id_produit",
        "nom",
        "categorie",
        "sous_categorie",
        "marque",
        "fournisseur",
    ),
    *("prix_catalogue", "origine_pays", "date_creation", "est_actif"),
)


def normalize_nulls(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `row_no` and the given text columns, replacing missing-value markers with null."""
    return project(raw, "row_no", **{name: marker_to_null(name) for name in columns})


def parse_orders(raw: DataFrame, statuses: Vocabulary = STATUSES) -> DataFrame:
    """Parse the dates, numbers and status of raw orders without dropping any rows."""
    return project(
        raw,
        "row_no",
        **{
            name: marker_to_null(name)
            for name in ("id_commande", "id_client", "id_produit")
        },
        date_commande=parse_date("date_commande"),
        quantite=parse_number("quantite"),
        prix_unitaire=parse_number("prix_unitaire"),
        statut=standardize_term("statut", statuses, literal(UNKNOWN_STATUS), fold),
        **{
            name: marker_to_null(name)
            for name in ("ville_livraison", "mode_paiement", "id_livreur")
        },
        date_livraison=parse_date("date_livraison"),
    )


def get_latest_orders(raw: DataFrame, statuses: Vocabulary = STATUSES) -> DataFrame:
    """Return the latest row per order, parsed but not validated. All rows with a null ID count as one order."""
    return last_per_key(parse_orders(raw, statuses), ["id_commande"])


def filter_valid_orders(
    latest_orders: DataFrame, city_list: DataFrame | None
) -> DataFrame:
    """Drop invalid orders, fill in missing courier IDs and standardize cities if `city_list` is given.

    An order whose latest row is invalid does not fall back to an earlier row.
    """
    orders = with_columns(
        latest_orders.filter(IS_VALID_ORDER),
        id_livreur=trim_or_default("id_livreur", literal(UNKNOWN_COURIER_ID)),
    )
    if city_list is not None:
        with_join_key = with_columns(orders, city_spelling=fold("ville_livraison"))
        joined = skew_aware_join(
            with_join_key, build_city_lookup(city_list, fold), "city_spelling"
        )
        orders = with_columns(
            joined, ville_livraison=f"coalesce(listed_city, {literal(UNLISTED_CITY)})"
        )
    return orders.select(*latest_orders.columns)


def clean_orders(
    raw: DataFrame, city_list: DataFrame | None, statuses: Vocabulary = STATUSES
) -> DataFrame:
    """Return the latest row per order, provided it has a date and a positive quantity and price."""
    return filter_valid_orders(get_latest_orders(raw, statuses), city_list)


def clean_clients(
    raw: DataFrame, as_of: date = AS_OF, merge_blank_emails: bool = True
) -> DataFrame:
    """Keep the latest sign-up per email, standardize sex and null out invalid emails and ages.

    Sign-ups without an email are deduplicated as one client unless `merge_blank_emails` is false.
    """
    sign_ups = with_columns(
        normalize_nulls(raw, RAW_CLIENT_COLUMNS),
        email_norm=f"coalesce({fold('email')}, '')",
        date_inscription=parse_date("date_inscription"),
    )
    dedup_keys = (
        ["email_norm"]
        if merge_blank_emails
        else ["email_norm", "IF(email_norm = '', row_no, NULL)"]
    )
    clients = with_columns(
        last_per_key(sign_ups, dedup_keys, SIGN_UP_ORDER),
        email=f"IF({is_well_formed_email('email')}, email, NULL)",
        sexe=standardize_term("sexe", SEXES, "'inconnu'", fold),
        date_naissance=parse_date("date_naissance"),
    )
    age = age_in_365_day_years("date_naissance", as_of)
    is_valid_age = f"{age} >= {VALID_AGE_RANGE[0]} AND {age} <= {VALID_AGE_RANGE[1]}"
    with_age = with_columns(
        clients,
        age=f"IF({is_valid_age}, {age}, NULL)",
        date_naissance=f"IF({is_valid_age}, date_naissance, NULL)",
    )
    return with_columns(with_age, tranche_age=age_band("age", AGE_BANDS)).select(
        *CLIENT_COLUMNS
    )


def standardize_products(entries: DataFrame) -> DataFrame:
    """Standardize the category and creation date and derive `est_actif`, without dropping any entries."""
    standardized = with_columns(
        entries,
        categorie=standardize_term("categorie", CATEGORIES, "'Inconnue'", fold),
        date_creation=f"coalesce({parse_date('date_creation')}, {literal(FALLBACK_CREATION_DATE)})",
        est_actif=f"coalesce(NOT {is_in(fold('actif'), INACTIVE_VALUES)}, true)",
    )
    return standardized.drop("actif")


def clean_products(entries: DataFrame) -> DataFrame:
    """Standardize catalog entries and impute missing prices with the category median. Scans `entries` twice."""
    products = standardize_products(entries)
    medians = exact_median(products, ["categorie"], "prix_catalogue", "median_price")
    price = f"CAST(coalesce(prix_catalogue, median_price, {FALLBACK_PRICE}) AS DECIMAL(12,2))"
    return with_columns(
        skew_aware_join(products, medians, "categorie"), prix_catalogue=price
    ).select(*PRODUCT_COLUMNS)
