"""Dimension tables of the order star schema. Surrogate keys start at 1 and follow natural key order."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import (
    Period,
    date_key,
    in_periods,
    is_weekend,
    month_name,
)
from starloom.functions.labels import revenue_segment
from starloom.functions.people import full_name
from starloom.functions.sql import literal, is_in
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.frames import aggregate, with_columns, literal_table, project
from starloom.operators.history import OPEN_END_DATE
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.plans.policy import AS_OF, COUNTRY, HOLIDAYS, RAMADAN
from starloom.plans.ventes.cleaning import UNKNOWN_COURIER_ID, SIGN_UP_ORDER

# Orders dated outside this range are excluded from the fact table.
CALENDAR_RANGE = (date(2020, 1, 1), date(2026, 12, 31))

RAMADAN_PERIODS = tuple(RAMADAN.values())

UNKNOWN_COURIER = "Livreur inconnu"


def day_attributes(
    date_expr: str,
    holidays: Iterable[date] = HOLIDAYS,
    ramadan: Iterable[Period] = RAMADAN_PERIODS,
) -> dict[str, str]:
    """Return the SQL expression for each date dimension column, derived from `date_expr`."""
    return {
        "id_date": date_key(date_expr),
        "date_complete": date_expr,
        "jour": f"day({date_expr})",
        "mois": f"month({date_expr})",
        "trimestre": f"quarter({date_expr})",
        "annee": f"year({date_expr})",
        "semaine": f"weekofyear({date_expr})",
        "libelle_jour": f"date_format({date_expr}, 'EEEE')",
        "libelle_mois": month_name(date_expr),
        "est_weekend": is_weekend(date_expr),
        "est_ferie": is_in(date_expr, holidays),
        "periode_ramadan": in_periods(date_expr, ramadan),
    }


def build_calendar(
    spark: SparkSession,
    date_range: Period = CALENDAR_RANGE,
    holidays: Iterable[date] = HOLIDAYS,
    ramadan: Iterable[Period] = RAMADAN_PERIODS,
) -> DataFrame:
    """Build the date dimension: one row per day, with ISO weeks and holiday and Ramadan flags."""
    days = spark.sql(
        f"SELECT explode(sequence({literal(date_range[0])}, {literal(date_range[1])})) AS calendar_day"
    )
    return project(days, **day_attributes("calendar_day", holidays, ramadan))


def calendar_coverage(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `nb_commandes`, the daily count of cleaned orders, to the calendar."""
    counts = aggregate(
        project(orders, date_complete="date_commande"),
        ["date_complete"],
        nb_commandes="count(*)",
    )
    return project(
        calendar.join(counts, "date_complete", "left"),
        *calendar.columns,
        nb_commandes="coalesce(nb_commandes, 0)",
    )


def with_segment(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `segment_client` based on each client's pre-tax total over cleaned orders of any status."""
    spending = aggregate(
        orders, ["id_client"], spending="sum(quantite * prix_unitaire)"
    )
    segmented = with_columns(
        clients.join(spending, "id_client", "left"),
        segment_client=revenue_segment("spending"),
    )
    return segmented.drop("spending")


def build_client_profiles(clients: DataFrame, city_list: DataFrame) -> DataFrame:
    """Return the latest cleaned sign-up per client ID, enriched with full name and region."""
    latest_clients = last_per_key(
        clients.filter("id_client IS NOT NULL"), ["id_client"], SIGN_UP_ORDER
    )
    return with_columns(
        skew_aware_join(latest_clients, deduplicate_cities(city_list), "ville"),
        nom_complet=full_name("prenom", "nom"),
        sexe="IF(sexe = 'inconnu', '?', sexe)",
        region_admin="coalesce(region_admin, 'Inconnue')",
    )


def dim_client(
    clients: DataFrame, orders: DataFrame, city_list: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build the client dimension from cleaned clients, adding revenue segments and surrogate keys."""
    members = project(
        with_segment(build_client_profiles(clients, city_list), orders),
        "id_client AS id_client_nk",
        *(
            "nom_complet",
            "tranche_age",
            "sexe",
            "ville",
            "region_admin",
            "segment_client",
            "canal_acquisition",
        ),
        date_debut=literal(as_of),
        date_fin=literal(OPEN_END_DATE),
        est_actif="true",
    )
    return add_sequential_id(members, ["id_client_nk"], "id_client_sk")


def get_latest_products(products: DataFrame) -> DataFrame:
    """Return the latest cleaned entry per product. Inactive products are kept so historical orders still join."""
    return project(
        last_per_key(
            products.filter("id_produit IS NOT NULL"),
            ["id_produit"],
            ["row_no", "entry_no"],
        ),
        id_produit_nk="id_produit",
        nom_produit="nom",
        **{
            name: name
            for name in ("categorie", "sous_categorie", "marque", "fournisseur")
        },
        prix_standard="prix_catalogue",
        origine_pays="origine_pays",
        date_debut="date_creation",
        date_fin=literal(OPEN_END_DATE),
        est_actif="est_actif",
    )


def dim_produit(products: DataFrame) -> DataFrame:
    """Build the product dimension by assigning surrogate keys to the latest cleaned products."""
    return add_sequential_id(
        get_latest_products(products), ["id_produit_nk"], "id_produit_sk"
    )


def deduplicate_cities(city_list: DataFrame) -> DataFrame:
    """Deduplicate cities by name, keeping the first row."""
    cities = first_per_key(
        city_list.withColumnRenamed("nom_ville_standard", "ville").coalesce(1),
        ["ville"],
    )
    return project(
        cities, "ville", "province", "region_admin", "zone_geo", pays=literal(COUNTRY)
    )


def dim_region(city_list: DataFrame) -> DataFrame:
    """Build the region dimension with one surrogate key per city. There is no unknown member for unmatched cities."""
    return add_sequential_id(deduplicate_cities(city_list), ["ville"], "id_region")


def build_courier_keys(orders: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct couriers in cleaned orders, plus the unknown courier."""
    unknown_courier = literal_table(
        orders.sparkSession, {"id_livreur_nk": "string"}, [[UNKNOWN_COURIER_ID]]
    )
    courier_ids = (
        project(orders, id_livreur_nk="id_livreur")
        .unionByName(unknown_courier)
        .distinct()
    )
    return add_sequential_id(courier_ids, ["id_livreur_nk"], "id_livreur")


def enrich_couriers(df: DataFrame, courier_list: DataFrame) -> DataFrame:
    """Look up courier name, vehicle type and zone by `id_livreur_nk`, using defaults for unmatched couriers."""
    is_unknown = f"id_livreur_nk = {literal(UNKNOWN_COURIER_ID)}"
    courier_lookup = courier_list.withColumnRenamed(
        "id_livreur", "id_livreur_nk"
    ).filter(f"NOT {is_unknown}")
    default_name = f"IF({is_unknown}, {literal(UNKNOWN_COURIER)}, concat('Livreur ', id_livreur_nk))"
    return project(
        skew_aware_join(df, courier_lookup, "id_livreur_nk"),
        *df.columns,
        nom_livreur=f"coalesce(nom_livreur, {default_name})",
        type_transport="coalesce(type_transport, 'Inconnu')",
        zone_couverture="coalesce(zone_couverture, 'Inconnue')",
    )
