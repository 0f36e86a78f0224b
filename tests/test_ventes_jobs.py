import csv
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.plans.ventes import cleaning, incremental, marts, queries
from starloom.plans.ventes.export import EXPORTS, export_dashboard
from starloom.plans.ventes.fact import FACT_COLUMNS
from starloom.plans.ventes.orders import FeedOrders, WarehouseOrders
from starloom.plans.ventes.quality import run_integrity_checks
from starloom.plans.ventes.star import DIMENSIONS, FACT
from starloom.sources.feed import RAW_CLIENT_COLUMNS, RAW_ORDER_COLUMNS, SCHEMAS, Feed
from starloom.sources.files import MissingTableError
from starloom.sources.warehouse import Warehouse
from tests.support import (
    DEFAULT_ROWS,
    assert_matches_spec,
    collect_multiset,
    collect_by_key,
    make_feed,
    count_scanned_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("ventes"))


@pytest.fixture(scope="module")
def warehouse(spark, small_data, work_dir):
    """Run the ETL job twice to check idempotency and return the loaded warehouse."""
    first_run, second_run = (
        collect_multiset(queries.ventes_etl_run(spark, small_data, work_dir))
        for _ in range(2)
    )
    assert first_run == second_run
    return Warehouse.under(spark, work_dir)


@pytest.mark.parametrize(
    "table", ["dim_client", "dim_produit", "dim_region", "dim_livreur"]
)
def test_stored_dimensions_match_spec(warehouse, small_data, table):
    assert_matches_spec(warehouse[table].toArrow(), f"ventes_{table}", small_data)


def test_facts_are_stored_once_with_single_load_timestamp(
    warehouse, small_data, work_dir
):
    assert_matches_spec(
        warehouse[FACT].select(*FACT_COLUMNS).toArrow(), "ventes_fact", small_data
    )
    assert (
        len(
            collect_multiset(
                warehouse[FACT].filter("date_chargement IS NOT NULL"), "date_chargement"
            )
        )
        == 1
    )
    assert "commandes, invalid_prices" in Path(work_dir, "logs/run.log").read_text()


def test_warehouse_orders_match_feed_orders(spark, warehouse, small_data):
    stored_orders = WarehouseOrders(warehouse)
    feed_orders = FeedOrders(Feed.from_parquet(spark, small_data))
    assert collect_multiset(
        stored_orders.rows(*stored_orders.catalog.columns)
    ) == collect_multiset(feed_orders.rows(*stored_orders.catalog.columns))


def test_integrity_checks_detect_orphaned_facts(spark, warehouse, tmp_path):
    corrupt_warehouse = Warehouse(spark, tmp_path)
    for table in (*DIMENSIONS, FACT):
        corrupt_warehouse.replace(
            table,
            warehouse[table].filter(
                "annee != 2025" if table == "dim_temps" else "true"
            ),
        )
    orphan_count = collect_by_key(
        run_integrity_checks(corrupt_warehouse), "check_name", "row_count"
    )["faits_sans_date"]
    assert (
        orphan_count == warehouse[FACT].filter("id_date DIV 10000 = 2025").count() > 0
    )


def test_failed_export_is_reported_and_other_exports_are_written_sorted(
    warehouse, tmp_path, monkeypatch
):
    def build_failing_report(orders):
        return orders.rows("ville").selectExpr("string(raise_error(ville))")

    monkeypatch.setitem(EXPORTS, "kpis", (build_failing_report, {}))
    outcomes = collect_by_key(
        export_dashboard(warehouse, str(tmp_path)),
        "export_name",
        "row_count",
        "succeeded",
    )
    assert outcomes.pop("kpis") == (0, False)
    assert all(succeeded for _, succeeded in outcomes.values())
    (file,) = tmp_path.glob("ca_region/*.csv")
    revenues = [
        Decimal(row["ca_ttc"])
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert (
        revenues == sorted(revenues, reverse=True)
        and len(revenues) == outcomes["ca_region"][0]
    )


def test_export_raises_when_warehouse_is_not_loaded(spark, tmp_path):
    with pytest.raises(MissingTableError, match=FACT):
        export_dashboard(Warehouse(spark, tmp_path), f"{tmp_path}/exports")


def test_cli_loads_csv_and_json_files(spark, tmp_path):
    region_columns = [
        name for name, dtype in SCHEMAS["ref_regions"].items() if dtype == "string"
    ]
    files = {
        "commandes_1.csv": (RAW_ORDER_COLUMNS, DEFAULT_ROWS["raw_commandes"]),
        "commandes_2.csv": (
            RAW_ORDER_COLUMNS,
            DEFAULT_ROWS["raw_commandes"] | {"quantite": "3"},
        ),
        "clients.csv": (RAW_CLIENT_COLUMNS, DEFAULT_ROWS["raw_clients"]),
        "regions.csv": (region_columns, DEFAULT_ROWS["ref_regions"]),
        "livreurs.csv": (SCHEMAS["ref_livreurs"], DEFAULT_ROWS["ref_livreurs"]),
    }
    for name, (columns, row) in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([columns, map(row.get, columns)])
    (tmp_path / "produits.json").write_text(
        DEFAULT_ROWS["raw_produits"]["body"], "utf-8"
    )
    main(["ventes", "load", "--files", str(tmp_path), "--work-dir", f"{tmp_path}/work"])
    orders = WarehouseOrders(Warehouse.under(spark, f"{tmp_path}/work"))
    loaded_df = orders.rows("nom_produit", "region_admin", "nom_livreur", "montant_ttc")
    assert collect_multiset(loaded_df) == {("Thé", "Nord-Est", "Omar Vel", 360): 1}


def test_upsert_resumes_after_interruption_and_stale_row_does_not_restore_deleted_order(
    spark, tmp_path
):
    orders = [
        dict(row_no=1),
        dict(row_no=2, id_commande="O2"),
        dict(row_no=8, quantite="0", landed_at=datetime(2026, 3, 1)),
        dict(row_no=5, landed_at=datetime(2026, 5, 31)),
        dict(row_no=9, id_commande="O2", quantite="4", landed_at=datetime(2026, 5, 1)),
    ]
    feed = make_feed(spark, tmp_path, raw_commandes=orders)
    raw_df = feed["raw_commandes"]
    stored_orders = incremental.IncrementalOrders(Warehouse.under(spark, str(tmp_path)))
    incremental.upsert_by_month(
        raw_df.filter("landed_at < '2026-04-01'"), stored_orders, date(2026, 3, 1)
    )
    for _ in range(2):
        report = incremental.upsert_by_month(raw_df, stored_orders, date(2026, 3, 1))
        assert report.collect() == [
            ("backfill", 2, 2, 0, 0, 2),
            ("2026-03", 1, 0, 0, 1, 1),
            ("2026-05", 2, 0, 1, 0, 1),
        ]
        assert collect_multiset(
            stored_orders.read(feed["ref_regions"])
        ) == collect_multiset(cleaning.clean_orders(raw_df, feed["ref_regions"]))


def test_incremental_upsert_and_mart_process_new_feed_rows(spark, tmp_path):
    april = dict(landed_at=datetime(2026, 4, 20))
    orders = [
        april,
        april | dict(id_commande="O2"),
        april | dict(quantite="3"),
        dict(id_commande="O3"),
    ]
    # Each run: (rows landed so far, expected upsert report, stored revenue before and after).
    runs = [
        (1, [("backfill", 0, 0, 0, 0, 0), ("2026-04", 1, 1, 0, 0, 1)], (None, 120)),
        (3, [("backfill", 0, 0, 0, 0, 0), ("2026-04", 3, 2, 0, 0, 2)], (120, 480)),
        (3, [("backfill", 0, 0, 0, 0, 0), ("2026-04", 3, 2, 0, 0, 2)], (120, 480)),
        (4, [("backfill", 1, 1, 0, 0, 1), ("2026-04", 3, 2, 0, 0, 3)], (480, 600)),
    ]
    warehouse = Warehouse.under(spark, str(tmp_path))
    for row_count, expected_report, expected_revenues in runs:
        data_dir = write_tables(
            tmp_path / f"first-{row_count}", raw_commandes=orders[:row_count]
        )
        assert (
            queries.ventes_orders_upsert(spark, data_dir, str(tmp_path)).collect()
            == expected_report
        )
        changes = queries.ventes_mart_incremental(
            spark, data_dir, str(tmp_path), cutover=date(2026, 3, 1)
        )
        assert collect_multiset(changes, "old_ca_ttc", "new_ca_ttc") == {
            expected_revenues: 1
        }
        assert collect_multiset(warehouse[incremental.MART_TABLE], "ca_ttc") == {
            expected_revenues[1:]: 1
        }
    assert (
        incremental.IncrementalOrders(warehouse, "mart_orders").latest.last_batch() == 3
    )

    data_dir = write_tables(
        tmp_path / "recatalogued",
        raw_commandes=orders,
        raw_produits=[{}, catalog(P1="mode")],
    )
    changes = queries.ventes_mart_incremental(
        spark, data_dir, str(tmp_path), cutover=date(2026, 3, 1)
    )
    assert collect_by_key(changes, "categorie", "change_kind") == {
        "Alimentation": "removed",
        "Mode": "added",
    }


def test_month_filter_on_stored_orders_skips_other_months(spark, tmp_path):
    table = incremental.IncrementalOrders(Warehouse(spark, tmp_path)).latest
    columns = (
        "string(id) AS id_commande",
        "id AS row_no",
        "make_date(2025, 1 + int(id % 12), 5) AS date_commande",
    )
    table.merge(0, spark.range(360_000).coalesce(1).selectExpr(*columns))
    assert (
        30_000
        <= count_scanned_rows(
            table.read().filter("date_commande BETWEEN '2025-06-01' AND '2025-06-30'")
        )
        < 90_000
    )


def catalog(**categories):
    entries = [
        dict(id_produit=product_id, categorie=category)
        for product_id, category in categories.items()
    ]
    return dict(body=json.dumps({"produits": entries}))


def test_fact_reload_refreshes_dimensions_and_tables_from_different_loads_are_rejected(
    spark, tmp_path
):
    def get_revenue_by_category():
        return collect_by_key(
            WarehouseOrders(warehouse).summarize(["ca_ttc"], ["categorie"]),
            "categorie",
            "ca_ttc",
        )

    warehouse = Warehouse.under(spark, str(tmp_path))
    queries.ventes_fact(spark, write_tables(tmp_path / "old"), str(tmp_path))
    data_dir = write_tables(
        tmp_path / "new",
        raw_produits=[catalog(P0="mode", P1="food"), dict(body="{cut off")],
    )
    queries.ventes_fact(spark, data_dir, str(tmp_path))
    assert get_revenue_by_category() == {"Alimentation": 120}
    assert (tmp_path / "catalog/is_readable=false").exists()

    warehouse.replace("dim_produit", warehouse["dim_produit"].limit(0))
    with pytest.raises(MissingTableError, match="different loads"):
        get_revenue_by_category()
    checks = collect_by_key(
        queries.ventes_integrity_checks(spark, data_dir, str(tmp_path)),
        "check_name",
        "row_count",
    )
    assert checks["faits_sans_produit"] == 1


def test_reports_read_stored_star_schema_without_feed(
    spark, warehouse, small_data, work_dir
):
    assert_matches_spec(
        queries.ventes_kpis(spark, "no such folder", work_dir).toArrow(),
        "ventes_kpis",
        small_data,
    )
    top_products = queries.ventes_top_products_city(
        spark, "no such folder", k=3, by_quantity=True, work_dir=work_dir
    )
    quantities = [row.qte_totale for row in sorted(top_products.collect())]
    assert len(quantities) == 3 and quantities == sorted(quantities, reverse=True)


def test_large_orders_excluded_from_fact_do_not_cause_overflow(
    spark, tmp_path, like_a_cluster
):
    large_order = dict(quantite="99999999", prix_unitaire="99999999")
    invalid_fields = [dict(statut="?"), dict(id_client="C9"), dict(id_produit="P9")]
    orders = [
        {},
        *(
            large_order | override | dict(id_commande=f"X{i}")
            for i, override in enumerate(invalid_fields)
        ),
    ]
    data_dir = write_tables(tmp_path, raw_commandes=orders)
    assert collect_multiset(queries.ventes_fact(spark, data_dir), "montant_ttc") == {
        (120,): 1
    }
    assert collect_multiset(queries.ventes_kpis(spark, data_dir), "ca_total") == {
        (120,): 1
    }


def test_largest_valid_orders_have_exact_amounts(spark, tmp_path):
    max_order = dict(quantite="99999999.9999", prix_unitaire="99999999.9999")
    data_dir = write_tables(
        tmp_path, raw_commandes=[max_order, max_order | dict(id_commande="O2")]
    )
    amounts = collect_multiset(
        queries.ventes_fact(spark, data_dir), "montant_ht", "montant_ttc"
    )
    assert amounts == {(9_999_999_999_980_000, 11_999_999_999_976_000): 2}


def test_segment_reports_do_not_parse_the_order_file_twice(
    spark, small_data, like_a_cluster
):
    assert not any(
        "raw_commandes" in file
        for file in queries.ventes_segment_basket(spark, small_data).inputFiles()
    )


def test_mart_rewrites_only_affected_month_partitions_even_after_failure(
    spark, tmp_path, monkeypatch
):
    orders = [
        {},
        dict(id_commande="O2", date_commande="2025-01-05"),
        dict(date_commande="2025-08-01"),
    ]
    feed = make_feed(spark, tmp_path, raw_commandes=orders)
    warehouse = Warehouse.under(spark, str(tmp_path))
    mart = incremental.IncrementalMart(feed, warehouse)
    updates_df = feed["raw_commandes"].filter("row_no = 3")
    mart.initialize(feed["raw_commandes"].filter("row_no < 3"))
    (january_file,) = [file for file in mart.read().inputFiles() if "=202501" in file]

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_partitions", fail_write)
        mart.apply(1, updates_df)
    for _ in range(2):
        assert collect_by_key(mart.apply(1, updates_df), "mois", "change_kind") == {
            6: "removed",
            8: "added",
        }
        assert collect_multiset(mart.read()) == collect_multiset(
            marts.monthly(FeedOrders(feed))
        )
    assert january_file in mart.read().inputFiles()
