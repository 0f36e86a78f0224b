"""Order fact table: eligibility rules, surrogate key lookups, amounts and delivery times."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.dates import date_key, in_periods
from starloom.functions.numbers import round_money, truncate_to_integer
from starloom.functions.sql import case_label, literal
from starloom.operators.frames import with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.plans.policy import VAT_FACTOR
from starloom.plans.ventes.cleaning import UNKNOWN_STATUS
from starloom.plans.ventes.dimensions import CALENDAR_RANGE

# Tax applies to the invoiced amount, i.e. after rounding to cents. The result may need one more digit of precision.
AMOUNT_BEFORE_TAX = round_money("quantite * prix_unitaire")
AMOUNT_WITH_TAX = f"CAST({AMOUNT_BEFORE_TAX} * {literal(VAT_FACTOR)} AS DECIMAL(19,2))"

IN_CALENDAR = in_periods("date_commande", [CALENDAR_RANGE])

# Conditions that exclude a cleaned order from the fact table, regardless of its client and product.
_REJECT_CONDITIONS = {
    "without_id": "id_commande IS NULL",
    "unknown_status": f"statut_commande = {literal(UNKNOWN_STATUS)}",
    "outside_calendar": f"NOT {IN_CALENDAR}",
}
IS_FACT_ELIGIBLE = " AND ".join(
    f"NOT ({condition})" for condition in _REJECT_CONDITIONS.values()
)
DROP_REASONS = {
    **_REJECT_CONDITIONS,
    "unknown_client": "id_client IS NULL",
    "unknown_product": "id_produit IS NULL",
}

FACT_COLUMNS = (
    *(
        "id_vente",
        "id_commande",
        "id_date",
        "id_client",
        "id_produit",
        "id_region",
        "id_livreur",
    ),
    *("id_client_nk", "id_produit_nk", "ville", "id_livreur_nk"),
    *(
        "quantite_vendue",
        "montant_ht",
        "montant_ttc",
        "remise_pct",
        "delai_livraison_jours",
        "statut_commande",
    ),
)

# The fact table is partitioned by order year.
FACT_PARTITION = "annee_commande"


def to_fact_columns(orders: DataFrame) -> DataFrame:
    """Map cleaned orders to fact table columns, without surrogate keys or amounts. `row_no` becomes `id_vente`."""
    delivery_days = "datediff(date_livraison, date_commande)"
    return project(
        orders,
        "id_commande",
        "date_commande",
        "quantite",
        "prix_unitaire",
        id_vente="row_no",
        id_client_nk="id_client",
        id_produit_nk="id_produit",
        ville="ville_livraison",
        id_livreur_nk="id_livreur",
        quantite_vendue=truncate_to_integer("quantite"),
        remise_pct="CAST(0 AS DECIMAL(5,2))",
        delai_livraison_jours=f"IF({delivery_days} < 0, 0, {delivery_days})",
        statut_commande="statut",
    )


def with_amounts(facts: DataFrame) -> DataFrame:
    """Add the amounts before and after tax. Both are exact even at the maximum quantity and price."""
    return with_columns(
        facts, montant_ht=AMOUNT_BEFORE_TAX, montant_ttc=AMOUNT_WITH_TAX
    )


def resolve_surrogate_keys(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up surrogate keys for all cleaned orders. Rows with a null `drop_reason` make up the fact table.

    Orders with an unmatched city are kept in the fact table with a null `id_region`.
    """
    key_lookups = {
        "ville": project(dimensions["dim_region"], "ville", "id_region"),
        "id_livreur_nk": project(
            dimensions["courier_keys"], "id_livreur_nk", "id_livreur"
        ),
        "id_produit_nk": project(
            dimensions["dim_produit"], "id_produit_nk", id_produit="id_produit_sk"
        ),
        "id_client_nk": project(
            dimensions["dim_client"], "id_client_nk", id_client="id_client_sk"
        ),
    }
    facts = to_fact_columns(orders)
    for natural_key, lookup in key_lookups.items():
        facts = skew_aware_join(facts, lookup, natural_key)
    return with_columns(
        facts, id_date=date_key("date_commande"), drop_reason=case_label(DROP_REASONS)
    )
