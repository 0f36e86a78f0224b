"""Approximate distinct buyer counts and revenue percentiles using bounded-size sketches."""

from pyspark.sql import DataFrame

from starloom.functions.dates import month_label, quarter_label
from starloom.functions.numbers import round_money
from starloom.operators.frames import aggregate, with_columns, explode_variants
from starloom.plans.shop.lines import IS_SOLD
from starloom.plans.shop.sales import Sales
from starloom.plans.ventes.measures import DELIVERED
from starloom.plans.ventes.orders import Orders
from starloom.plans.ventes.reports import SEGMENT_PERCENTILES

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14

# A percentile's rank error is at most the number of clients divided by this value.
PERCENTILE_ACCURACY = 2000


def build_buyer_sketches(sales: Sales) -> DataFrame:
    """Count sold lines and build a HyperLogLog sketch of their customers, per month and delivery region."""
    sold_lines = sales.rows(
        "order_status", "order_date", "region", "customer_id"
    ).filter(IS_SOLD)
    return aggregate(
        with_columns(sold_lines, month_start="trunc(order_date, 'MONTH')"),
        ["month_start", "region"],
        line_count="count(*)",
        buyers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and region, by quarter and region, by year, and overall.

    Unlike distinct counts, sketches are mergeable: a customer seen in several months is counted once.
    """
    grouping_sets = [
        {
            "cut_name": "'month_region'",
            "period_label": month_label("month_start"),
            "region": "region",
        },
        {
            "cut_name": "'quarter_region'",
            "period_label": quarter_label("month_start"),
            "region": "region",
        },
        {
            "cut_name": "'year'",
            "period_label": "date_format(month_start, 'yyyy')",
            "region": "''",
        },
        {"cut_name": "'total'", "period_label": "''", "region": "''"},
    ]
    return aggregate(
        explode_variants(sketches, grouping_sets, ["line_count", "buyers"]),
        ["cut_name", "period_label", "region"],
        line_count="sum(line_count)",
        customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def estimate_segment_thresholds(orders: Orders) -> DataFrame:
    """Estimate the revenue thresholds between Bronze, Silver and Gold clients, per year and overall."""
    delivered = orders.rows(
        "statut_commande", "annee", "id_client_nk", "montant_ttc"
    ).filter(DELIVERED)
    orders_by_period = explode_variants(
        delivered,
        [{"periode": "string(annee)"}, {"periode": "'all'"}],
        ["id_client_nk", "montant_ttc"],
    )
    quantiles = list(SEGMENT_PERCENTILES.values())
    estimates = aggregate(
        aggregate(
            orders_by_period,
            ["periode", "id_client_nk"],
            revenue=round_money("sum(montant_ttc)"),
        ),
        ["periode"],
        nb_clients="count(*)",
        thresholds=f"percentile_approx(revenue, array({', '.join(map(str, quantiles))}), {PERCENTILE_ACCURACY})",
    )
    variants = [
        {"percentile_no": str(int(quantile * 100)), "seuil": f"thresholds[{i}]"}
        for i, quantile in enumerate(quantiles)
    ]
    return explode_variants(estimates, variants, ["periode", "nb_clients"]).select(
        "periode", "percentile_no", "nb_clients", "seuil"
    )
