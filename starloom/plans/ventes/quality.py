"""Cleaning rule metrics and data quality checks for the order star schema."""

from decimal import Decimal

from pyspark.sql import DataFrame

from starloom.functions.labels import SEGMENTS
from starloom.functions.sql import literal
from starloom.functions.text import trim_or_default
from starloom.operators.constraints import (
    allowed_values,
    in_range,
    list_violations,
    max_length,
    not_null,
    orphan_keys,
)
from starloom.operators.frames import aggregate, unpivot_aggregates, project, union_all
from starloom.plans.ventes import cleaning
from starloom.plans.ventes.cleaning import (
    HAS_DATE,
    HAS_PRICE,
    HAS_QUANTITY,
    IS_VALID_ORDER,
)
from starloom.plans.ventes.star import DIMENSIONS, FACT
from starloom.sources.feed import Feed
from starloom.sources.warehouse import Warehouse

MAX_AMOUNT = Decimal("9999999999.99")

# Declared warehouse constraints: table -> (row identifier column, constraints).
CONSTRAINTS = {
    FACT: (
        "id_commande",
        (
            *(
                not_null(key)
                for key in ("id_date", "id_client", "id_produit", "id_region")
            ),
            in_range("quantite_vendue", 1),
            in_range("montant_ht", 0, MAX_AMOUNT),
            in_range("montant_ttc", 0, MAX_AMOUNT),
            allowed_values("statut_commande", cleaning.STATUSES),
            max_length("id_commande", 30),
        ),
    ),
    "dim_client": (
        "id_client_nk",
        (
            allowed_values("segment_client", SEGMENTS),
            max_length("id_client_nk", 20),
            max_length("nom_complet", 200),
            max_length("ville", 100),
        ),
    ),
    "dim_produit": (
        "id_produit_nk",
        (
            not_null("nom_produit"),
            max_length("id_produit_nk", 20),
            max_length("nom_produit", 200),
            max_length("marque", 100),
            max_length("fournisseur", 100),
        ),
    ),
}

# Referential integrity checks: check name -> (foreign key in the fact table, dimension table, dimension key).
_FOREIGN_KEYS = {
    "faits_sans_date": ("id_date", "dim_temps", "id_date"),
    "faits_sans_produit": ("id_produit", "dim_produit", "id_produit_sk"),
    "faits_sans_client": ("id_client", "dim_client", "id_client_sk"),
    "faits_sans_region": ("id_region", "dim_region", "id_region"),
}


def compute_rule_metrics(
    feed: Feed,
    latest_orders: DataFrame,
    clean_clients: DataFrame,
    catalog_entries: DataFrame,
) -> DataFrame:
    """Count the rows each cleaning rule drops or modifies, excluding rows dropped by earlier rules."""
    order_rules = {
        "invalid_dates": f"NOT {HAS_DATE}",
        "unknown_statuses": f"{HAS_DATE} AND statut = {literal(cleaning.UNKNOWN_STATUS)}",
        "invalid_quantities": f"{HAS_DATE} AND NOT {HAS_QUANTITY}",
        "invalid_prices": f"{HAS_DATE} AND {HAS_QUANTITY} AND NOT {HAS_PRICE}",
        "missing_couriers": f"{IS_VALID_ORDER} AND {trim_or_default('id_livreur', 'NULL')} IS NULL",
        "rows_out": IS_VALID_ORDER,
    }
    client_rules = {"invalid_emails": "email IS NULL", "rows_out": "true"}
    product_rules = {
        "rows_in": "true",
        "missing_prices": "prix_catalogue IS NULL",
        "inactive": "NOT est_actif",
        "rows_out": "true",
    }

    def count_by_rule(
        feed_name: str, df: DataFrame, rules: dict[str, str], **extra_metrics: str
    ) -> DataFrame:
        metrics = {
            rule: f"count_if({condition})" for rule, condition in rules.items()
        } | extra_metrics
        return project(
            unpivot_aggregates(df, "rule_name", "row_count", metrics),
            "*",
            feed=literal(feed_name),
        )

    # Duplicates = raw rows - deduplicated rows, so the deduplicated counts are negated before summing.
    partial_counts = [
        count_by_rule(
            "commandes",
            feed["raw_commandes"],
            {"rows_in": "true"},
            duplicates="count(*)",
        ),
        count_by_rule("commandes", latest_orders, order_rules, duplicates="-count(*)"),
        count_by_rule(
            "clients", feed["raw_clients"], {"rows_in": "true"}, duplicates="count(*)"
        ),
        count_by_rule("clients", clean_clients, client_rules, duplicates="-count(*)"),
        count_by_rule(
            "produits", cleaning.standardize_products(catalog_entries), product_rules
        ),
    ]
    return aggregate(
        union_all(partial_counts), ["feed", "rule_name"], row_count="sum(row_count)"
    )


def run_integrity_checks(warehouse: Warehouse) -> DataFrame:
    """Count total rows, orphaned fact rows and invalid measures in the warehouse tables."""
    tables = {table: warehouse[table] for table in (*DIMENSIONS, FACT)}
    measure_checks = {
        "quantites_invalides": "count_if(quantite_vendue <= 0)",
        "montants_negatifs": "count_if(montant_ht < 0 OR montant_ttc < 0)",
    }
    checks = [
        (df, {table: "count(*)", **(measure_checks if table == FACT else {})})
        for table, df in tables.items()
    ]
    for check, (foreign_key, dimension, dim_key) in _FOREIGN_KEYS.items():
        checks.append(
            (
                orphan_keys(tables[FACT], foreign_key, tables[dimension], dim_key),
                {check: "coalesce(sum(facts), 0)"},
            )
        )
    return union_all(
        unpivot_aggregates(df, "check_name", "row_count", metrics)
        for df, metrics in checks
    )


def audit_constraints(
    fact: DataFrame, dim_client: DataFrame, dim_produit: DataFrame
) -> DataFrame:
    """Validate the three tables against `CONSTRAINTS` and return one row per violation."""
    tables = {FACT: fact, "dim_client": dim_client, "dim_produit": dim_produit}
    return union_all(
        list_violations(table, df, *CONSTRAINTS[table]) for table, df in tables.items()
    )
