"""Report queries for the order dashboard.

Window functions here run on pre-aggregated data with one row per month, reference city or segment.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from starloom.functions.dates import month_label, quarter_label
from starloom.functions.labels import alert_badge, compact_amount, revenue_segment
from starloom.functions.numbers import (
    to_total_amount,
    growth_percent,
    round_money,
    percent,
    ratio,
)
from starloom.functions.sql import literal, is_in
from starloom.operators.frames import aggregate, with_columns, explode_variants, project
from starloom.operators.ranking import exact_percentiles, rank_descending, top_k
from starloom.plans.policy import HOME_CITY
from starloom.plans.ventes.dimensions import UNKNOWN_COURIER
from starloom.plans.ventes.measures import ARRIVED, DELIVERED, HAS_REGION, ORDER_CATALOG
from starloom.plans.ventes.orders import Orders
from starloom.sources.scratch import stage

FOOD = "Alimentation"

# Minimum revenue percentiles for the Silver and Gold client segments.
SEGMENT_PERCENTILES = {"silver": Decimal("0.30"), "gold": Decimal("0.70")}

# First year included in the 'mart' basis of the Ramadan index.
FIRST_INDEX_YEAR = 2022


def _share_of_total(amount: str) -> str:
    return percent(amount, f"sum({amount}) OVER ()")


def build_mart_rollups(monthly_mart: DataFrame) -> DataFrame:
    """Roll up the monthly mart to four dashboard views. The average basket is recomputed from totals, never averaged."""
    month, quarter = (
        label_fn("make_date(annee, mois, 1)")
        for label_fn in (month_label, quarter_label)
    )
    views = {
        "month": {"periode": month},
        "category": {"categorie": "categorie"},
        "region_month": {"periode": month, "region_admin": "region_admin"},
        "region_category_quarter": {
            "periode": quarter,
            "region_admin": "region_admin",
            "categorie": "categorie",
        },
    }
    key_defaults = dict.fromkeys(("periode", "region_admin", "categorie"), "'all'")
    totals = ["ca_ttc", "volume_vendu", "nb_commandes"]
    grouping_sets = [
        {"view_name": literal(name), **key_defaults, **group_keys}
        for name, group_keys in views.items()
    ]
    exploded = explode_variants(monthly_mart, grouping_sets, totals)
    return ORDER_CATALOG.roll_up(
        exploded, ["view_name", *key_defaults], [*totals, "panier_moyen"]
    )


def compute_region_growth(monthly_mart: DataFrame) -> DataFrame:
    """Compute each region's monthly revenue growth relative to its previous month with sales."""
    monthly_revenue = aggregate(
        monthly_mart,
        ["region_admin", "annee", "mois"],
        ca_total=round_money("sum(ca_ttc)"),
    )
    lagged = with_columns(
        monthly_revenue,
        ca_precedent="lag(ca_total) OVER (PARTITION BY region_admin ORDER BY annee, mois)",
    )
    return with_columns(
        lagged, evolution_pct=growth_percent("ca_total", "ca_precedent")
    )


def ramadan_months(orders: Orders, category: str = FOOD) -> DataFrame:
    """Aggregate a category's monthly revenue and volume across all statuses, split by Ramadan and non-Ramadan days."""
    group_keys = ["annee", "mois", "libelle_mois", "periode_ramadan"]
    return orders.summarize(
        ["ca_ttc", "volume_vendu"], group_keys, f"categorie = {literal(category)}"
    )


def compute_ramadan_index(orders: Orders, category: str = FOOD) -> DataFrame:
    """Compute a category's average revenue per row during and outside Ramadan as an index (non-Ramadan = 100).

    The 'monthly' basis uses the grain of `ramadan_months`, and the 'mart' basis uses the grain of
    the monthly mart. Both are aggregated in a single pass over the orders.
    """
    month_keys = ["annee", "mois", "periode_ramadan"]
    totals = ["ca_ttc", "volume_vendu"]
    group_keys = [*month_keys, "region_admin", "zone_geo", "statut_commande"]
    bases = [
        {
            "basis": "'monthly'",
            "region_admin": "''",
            "zone_geo": "''",
            "counts": "true",
        },
        {
            "basis": "'mart'",
            "region_admin": "region_admin",
            "zone_geo": "zone_geo",
            "counts": f"{DELIVERED} AND {HAS_REGION} AND annee >= {FIRST_INDEX_YEAR}",
        },
    ]
    exploded = explode_variants(
        orders.summarize(totals, group_keys, f"categorie = {literal(category)}"),
        bases,
        [*month_keys, *totals],
    )
    rolled_up = ORDER_CATALOG.roll_up(
        exploded.filter("counts"),
        ["basis", *month_keys, "region_admin", "zone_geo"],
        totals,
    )
    period_totals = aggregate(
        rolled_up,
        ["basis", "periode_ramadan"],
        nb_lignes="count(*)",
        volume_total="sum(volume_vendu)",
        ca=round_money("sum(ca_ttc)"),
    )
    baseline = "max(IF(periode_ramadan, NULL, struct(ca, nb_lignes))) OVER (PARTITION BY basis)"
    return project(
        with_columns(period_totals, outside=baseline),
        "basis",
        "periode_ramadan",
        "nb_lignes",
        "volume_total",
        ca_moyen=ratio("ca", "nb_lignes"),
        indice=percent("ca * outside.nb_lignes", "outside.ca * nb_lignes"),
    )


def kpis(orders: Orders) -> DataFrame:
    """Return a single row of KPIs across all order statuses."""
    metrics = orders.summarize(
        {
            "ca_total": "ca_ttc",
            "nb_commandes": "nb_commandes",
            "nb_clients": "nb_clients",
            "panier_moyen": "panier_moyen",
            "taux_retour_pct": "taux_retour_pct",
            "delai_moyen_jours": "delai_moyen",
        }
    )
    return with_columns(metrics, ca_label=compact_amount("ca_total"))


def revenue_by_city(orders: Orders) -> DataFrame:
    """Compute delivered revenue, order and client counts, average basket and revenue share per reference city."""
    cities = orders.summarize(
        ["ca_ttc", "nb_commandes", "nb_clients", "panier_moyen"],
        ["ville", "region_admin", "zone_geo"],
        f"{DELIVERED} AND {HAS_REGION}",
    )
    return with_columns(cities, pct_ca=_share_of_total("ca_ttc"))


def top_products_in_city(
    orders: Orders, city: str = HOME_CITY, k: int = 20, by_quantity: bool = False
) -> DataFrame:
    """Return the top `k` products in `city` by delivered revenue, or by quantity if `by_quantity` is set."""
    products = orders.summarize(
        {"qte_totale": "volume_vendu", "ca_total": "ca_ttc"},
        ["nom_produit", "categorie", "marque"],
        f"{DELIVERED} AND ville = {literal(city)}",
    )
    order_by = "ca_total DESC, nom_produit NULLS LAST, categorie, marque NULLS LAST"
    top_products = top_k(
        products,
        [],
        f"qte_totale DESC, {order_by}" if by_quantity else order_by,
        k,
        "rang",
    )
    return top_products.select("rang", *products.columns)


def percentile_segments(orders: Orders) -> DataFrame:
    """Summarize Gold, Silver and Bronze client segments defined by exact percentiles of delivered revenue."""
    client_revenue = stage(
        orders.summarize(["ca_ttc", "nb_commandes"], ["id_client_nk"], DELIVERED),
        "client_revenue",
    )
    thresholds = exact_percentiles(
        client_revenue, [], "ca_ttc", SEGMENT_PERCENTILES
    ).first()
    segment_expr = revenue_segment(
        "ca_ttc", gold=literal(thresholds["gold"]), silver=literal(thresholds["silver"])
    )
    segments = aggregate(
        with_columns(client_revenue, segment_client=segment_expr),
        ["segment_client"],
        nb_commandes="sum(nb_commandes)",
        nb_clients="count(*)",
        ca_total=round_money("sum(ca_ttc)"),
        panier_moyen=ratio("sum(ca_ttc)", "sum(nb_commandes)"),
    )
    return with_columns(segments, pct_ca=_share_of_total("ca_total"))


def return_rates(
    orders: Orders, by: Sequence[str] = ("categorie",), where: str = "true"
) -> DataFrame:
    """Compute the percentage of orders with a returned status per group, with a traffic-light alert badge."""
    measures = {
        "nb_total": "nb_commandes",
        "nb_retours": "nb_retours",
        "taux_retour_pct": "taux_retour_pct",
    }
    return with_columns(
        orders.summarize(measures, by, where), badge=alert_badge("taux_retour_pct")
    )


def courier_scorecard(orders: Orders) -> DataFrame:
    """Compute delivery and return metrics per courier and rank by average delivery time; the unknown courier is unranked."""
    couriers = orders.summarize(
        {
            "nb_livraisons": "nb_commandes",
            **{
                name: name
                for name in (
                    "delai_moyen",
                    "nb_retards",
                    "taux_retard_pct",
                    "nb_retours",
                )
            },
        },
        ["nom_livreur", "type_transport", "zone_couverture"],
        ARRIVED,
    )
    scored = with_columns(
        couriers,
        is_known=f"nom_livreur != {literal(UNKNOWN_COURIER)}",
        speed="-delai_moyen",
    )
    ranked = rank_descending(scored, ["is_known"], "speed", "rang")
    return project(ranked, *couriers.columns, rang="IF(is_known, rang, NULL)")


def compute_avg_basket_by_segment(
    orders: Orders, by: Sequence[str] = ("segment_client",), where: str = "true"
) -> DataFrame:
    """Compute the average basket and revenue share per stored segment for active clients' delivered orders."""
    measures = {
        "nb_commandes": "nb_commandes",
        "ca_total": "ca_ttc",
        "panier_moyen": "panier_moyen",
    }
    segments = orders.summarize(
        measures, by, f"{DELIVERED} AND est_actif AND ({where})"
    )
    return with_columns(segments, pct_ca=_share_of_total("ca_total"))


def aggregate_by_product_month_segment(
    orders: Orders, years: Sequence[int] = (2024, 2025)
) -> DataFrame:
    """Aggregate quantity and revenue by product, month and client segment across all order statuses."""
    group_keys = ["id_produit_nk", "nom_produit", "annee", "mois", "segment_client"]
    return orders.summarize(
        {"qte_totale": "volume_vendu", "ca_ttc": "ca_ttc"},
        group_keys,
        is_in("annee", years),
    )


def build_client_profile_report(orders: Orders, clients: DataFrame) -> DataFrame:
    """Summarize clients, including non-buyers, and their orders by each `dimensions.build_client_profiles` attribute."""
    count_exprs = {
        "nb_commandes": "count(*)",
        "nb_livrees": f"count_if({DELIVERED})",
        "nb_retours": ORDER_CATALOG.measure("nb_retours"),
    }
    facts = orders.rows(
        "id_client_nk", "statut_commande", "montant_ttc"
    ).withColumnRenamed("id_client_nk", "id_client")
    buyer_totals = aggregate(
        facts,
        ["id_client"],
        **count_exprs,
        spent=f"sum(IF({DELIVERED}, montant_ttc, NULL))",
    )
    attributes = ("tranche_age", "sexe", "canal_acquisition", "region_admin", "ville")
    grouping_sets = [
        {"cut_name": literal(name), "member": f"coalesce({name}, '')"}
        for name in attributes
    ]
    group_totals = aggregate(
        explode_variants(
            clients.join(buyer_totals, "id_client", "left"),
            grouping_sets,
            [*count_exprs, "spent"],
        ),
        ["cut_name", "member"],
        nb_clients="count(*)",
        nb_clients_actifs="count(spent)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        ca_ttc=to_total_amount("sum(spent)"),
    )
    avg_basket = (
        f"IF(nb_livrees = 0, NULL, {to_total_amount(ratio('ca_ttc', 'nb_livrees'))})"
    )
    return with_columns(
        group_totals,
        panier_moyen=avg_basket,
        taux_retour_pct=percent("nb_retours", "nb_commandes"),
    )
