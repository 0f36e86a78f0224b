"""Test the order file's business rules on handwritten rows. All names and addresses are fictional."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from starloom.plans.policy import AS_OF
from starloom.plans.ventes import cleaning, history, reports
from starloom.plans.ventes.orders import FeedOrders
from starloom.plans.ventes.star import FACT, OrderStar
from starloom.sources.catalog import extract_catalog_entries
from starloom.sources.warehouse import Warehouse
from tests.support import collect_multiset, collect_by_key, make_feed


def make_catalog_export(*entries, **columns):
    return dict(
        body=json.dumps(
            {"produits": [{"id_produit": "P1", **entry} for entry in entries]}
        ),
        **columns,
    )


def test_deduplication_drops_order_with_invalid_latest_row_and_merges_null_ids(
    spark, tmp_path
):
    orders = [
        {},
        dict(quantite="0"),
        dict(id_commande=None),
        dict(id_commande="N/A"),
        dict(id_commande="o1"),
    ]
    feed = make_feed(spark, tmp_path, raw_commandes=orders)
    cleaned_df = cleaning.clean_orders(feed["raw_commandes"], feed["ref_regions"])
    assert collect_by_key(cleaned_df, "id_commande", "row_no") == {None: 4, "o1": 5}


def test_order_cleaning_is_accent_sensitive_and_accepts_custom_statuses(
    spark, tmp_path
):
    orders = [
        dict(statut="en_cours", ville_livraison="Zélmara", id_livreur="\t"),
        dict(id_commande="O2", statut=" KO"),
    ]
    feed = make_feed(spark, tmp_path, raw_commandes=orders)
    cleaned_df = cleaning.clean_orders(feed["raw_commandes"], feed["ref_regions"])
    assert collect_by_key(cleaned_df, "statut", "ville_livraison", "id_livreur") == {
        "inconnu": ("Non renseignée", "-1"),
        "annulé": ("Zelmara", "L1"),
    }
    custom_df = cleaning.clean_orders(
        feed["raw_commandes"], None, cleaning.STATUSES | {"en_cours": ("en_cours",)}
    )
    assert collect_by_key(custom_df, "id_commande", "statut") == {
        "O1": "en_cours",
        "O2": "annulé",
    }


def test_client_deduplication_keeps_latest_signup_and_merges_blank_emails_by_default(
    spark, tmp_path
):
    clients = [
        dict(date_inscription="?"),
        dict(email="ANA@mail.test ", date_inscription="2026-01-01"),
    ]
    clients += [dict(email=None), dict(email=" ")]
    raw_df = make_feed(spark, tmp_path, raw_clients=clients)["raw_clients"]
    assert collect_by_key(cleaning.clean_clients(raw_df), "row_no", "email") == {
        1: "ana@mail.test",
        4: None,
    }
    assert collect_by_key(
        cleaning.clean_clients(raw_df, merge_blank_emails=False), "row_no", "email"
    ).keys() == {1, 3, 4}


def test_age_bands_include_their_upper_bound(spark, tmp_path):
    bands = {
        15: "Unknown",
        16: "<18",
        18: "<18",
        25: "18-24",
        65: "55-64",
        66: "65+",
        100: "65+",
        101: "Unknown",
    }
    clients = [
        dict(
            row_no=age, email=str(age), date_naissance=str(AS_OF - timedelta(365 * age))
        )
        for age in bands
    ]
    cleaned_df = cleaning.clean_clients(
        make_feed(spark, tmp_path, raw_clients=clients)["raw_clients"]
    )
    assert collect_by_key(cleaned_df, "row_no", "tranche_age") == bands


def test_missing_prices_are_imputed_with_median_including_negative_prices(
    spark, tmp_path
):
    entries = [
        dict(categorie="Food", prix_catalogue=price) for price in (-1, "4.01", "offert")
    ] + [dict(actif=" NON")]
    feed = make_feed(spark, tmp_path, raw_produits=[make_catalog_export(*entries)])
    products = cleaning.clean_products(extract_catalog_entries(feed["raw_produits"]))
    values_by_entry = collect_by_key(
        products, "entry_no", "prix_catalogue", "est_actif"
    )
    assert (values_by_entry[3], values_by_entry[4]) == (
        (Decimal("1.51"), True),
        (100, False),
    )


def test_fact_load_applies_tax_after_rounding_and_logs_rejected_counts(
    spark, tmp_path, caplog
):
    orders = [
        dict(
            quantite="0.5",
            prix_unitaire="0.25",
            date_livraison="2025-06-01",
            ville_livraison="Nowhere",
        ),
        dict(id_commande="O2", id_client="c1"),
        dict(id_commande="O3", date_commande="2027-01-01"),
    ]
    star = OrderStar(make_feed(spark, tmp_path, raw_commandes=orders))
    with caplog.at_level("INFO", "starloom"):
        fact = star.load(Warehouse.under(spark, str(tmp_path)))[FACT]
    measures = collect_multiset(
        fact,
        "quantite_vendue",
        "montant_ht",
        "montant_ttc",
        "delai_livraison_jours",
        "id_region",
    )
    assert measures == {(0, Decimal("0.13"), Decimal("0.16"), 0, None): 1}
    assert (
        "'outside_calendar': 1, 'unknown_client': 1, 'unknown_product': 0"
        in caplog.text
    )


def test_equal_revenues_share_a_percentile_segment(spark, tmp_path):
    prices = ["1", "2", "2", "2", "2", "9"]
    orders = [
        dict(id_commande=f"O{i}", id_client=f"C{i}", prix_unitaire=price)
        for i, price in enumerate(prices)
    ]
    clients = [
        dict(id_client=f"C{i}", email=f"{i}@mail.test") for i in range(len(prices))
    ]
    feed = make_feed(spark, tmp_path, raw_commandes=orders, raw_clients=clients)
    segments = reports.percentile_segments(FeedOrders(feed))
    assert collect_by_key(segments, "segment_client", "nb_clients") == {
        "Gold": 5,
        "Bronze": 1,
    }


def test_revenue_is_attributed_to_category_as_of_order_date(spark, tmp_path):
    exports = [
        make_catalog_export(dict(categorie="food"), landed_at=datetime(2025, 3, 1)),
        make_catalog_export(
            dict(categorie="mode"), landed_at=datetime(2025, 6, 10, 23)
        ),
    ]
    orders = [
        dict(id_commande=day, date_commande=day)
        for day in ("2025-01-01", "2025-06-09", "2025-06-10")
    ]
    feed = make_feed(spark, tmp_path, raw_produits=exports, raw_commandes=orders)
    versions = history.PRODUCT_HISTORY.build(
        history.build_product_updates(feed["raw_produits"])
    )
    revenue = history.revenue_by_historical_category(FeedOrders(feed), versions)
    order_counts = collect_multiset(
        revenue, "categorie_at_sale", "categorie_now", "nb_commandes"
    )
    assert order_counts == Counter([("Alimentation", "Mode", 2), ("Mode", "Mode", 1)])
