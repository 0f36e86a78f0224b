import csv
import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from starloom.cli import main
from starloom.concurrency import run_for_each
from starloom.operators.frames import with_columns, literal_table
from starloom.operators.joins import build_key_filter
from starloom.plans.shop.queries import shop_ramadan_categories
from starloom.sources.catalog import extract_catalog_entries, read_catalog
from starloom.sources.changelog import UpsertTable, to_signed_rows
from starloom.sources.feed import SHOP_SCHEMAS
from starloom.sources.files import MissingTableError
from starloom.sources.jdbc import Database
from starloom.sources.plain_files import read_text_table
from starloom.sources.scratch import stage, staging_area
from starloom.sources.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_feed,
    count_scanned_rows,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def inject_failure(df):
    """Simulate a job failure by raising an error when the row with id 3 is evaluated."""
    return with_columns(df, id="IF(id = 3, raise_error('stopped'), id)")


def test_csv_rows_are_numbered_by_file_name_then_record_order(spark, tmp_path):
    for name, values in {
        "b.csv": ["z", "y"] * 50,
        "a.csv": ["x", "two\nlines"],
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([[value] for value in ["cell", *values]])
    values_by_row_no = collect_by_key(
        read_text_table(spark, str(tmp_path), ["cell"]), "row_no", "cell"
    )
    assert values_by_row_no == dict(enumerate(["x", "two\nlines", *["z", "y"] * 50], 1))


def test_catalog_parses_fields_as_strings_and_prices_as_decimals(spark, tmp_path):
    body = """ {"version": 2, "produits": [
        {"id_produit": 7, "nom": "Th\\u00e9 \\"vert\\"", "actif": true, "prix_catalogue": 1.000049999999999999999},
        {"nom": "", "actif": 0, "prix_catalogue": " 12.5 ", "extra": {"a": [1]}},
        {"actif": null, "prix_catalogue": "12,50"}, {}]}\n"""
    entries = extract_catalog_entries(
        make_feed(spark, tmp_path, raw_produits=[dict(body=body)])["raw_produits"]
    )
    assert collect_by_key(
        entries, "entry_no", "id_produit", "nom", "actif", "prix_catalogue"
    ) == {
        1: ("7", 'Thé "vert"', "true", Decimal(1)),
        2: (None, "", "0", Decimal("12.5")),
        3: (None, None, None, None),
        4: (None, None, None, None),
    }


def test_malformed_catalog_documents_are_skipped_and_recorded(spark, tmp_path):
    valid = '{"produits": [{"id_produit": "P1"}]}'
    # Deliberately malformed test documents.
    malformed = [
        None,
        "",
        valid[:-1],
        valid[:-2] + ', {"id',
        valid + " x",
        valid + "}",
        valid * 2,
        f"[{valid}]",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid[:-2] + ", 5]}",
        valid[:-2] + ", null]}",
    ]
    malformed += ['{"produits": {}}', "{}", "null"]
    documents = [dict(body=body) for body in [*malformed, '{"produits": []}', valid]]
    entries = read_catalog(
        make_feed(spark, tmp_path, raw_produits=documents)["raw_produits"],
        f"{tmp_path}/catalog",
    )
    assert collect_multiset(entries, "row_no") == {(len(documents),): 1}
    unreadable_df = spark.read.parquet(f"{tmp_path}/catalog/is_readable=false")
    assert sorted(row["row_no"] for row in unreadable_df.collect()) == list(
        range(1, len(malformed) + 1)
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(
        f"{checkpoint_dir}/starloom-" in file
        for file in stage(spark.range(3), "numbers").inputFiles()
    )


def test_staging_area_cleans_up_tables_staged_by_report(spark, small_data):
    with staging_area(spark):
        report = shop_ramadan_categories(spark, small_data)
        staged_files = [
            Path(urlparse(file).path)
            for file in report.inputFiles()
            if "/starloom-" in file
        ]
        assert report.collect() and staged_files
    assert not any(file.exists() for file in staged_files)


def test_staging_area_deletes_only_tables_staged_in_its_scope(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(stage(spark.range(3), "outside"))
    with staging_area(spark):
        inner_dirs = run_for_each(
            spark, "ab", lambda label: get_table_dir(stage(spark.range(3), label))
        ).values()
        assert all(path.exists() for path in inner_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in inner_dirs)


def test_failed_load_preserves_previous_table_version(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace("numbers", inject_failure(spark.range(9)))
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse["numbers"]
    for size in (5, 2, 0, 4):
        warehouse.replace("numbers", spark.range(size), notes={"size": size})
        with pytest.raises(SPARK_ERRORS):
            warehouse.replace("numbers", inject_failure(spark.range(9)))
        assert (
            warehouse["numbers"].count() == warehouse.notes("numbers")["size"] == size
        )
    warehouse.replace("numbers", warehouse["numbers"].filter("id > 0"))
    assert spark.read.parquet(warehouse.location("numbers")).count() == 3


def test_warehouse_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="table name"):
        Warehouse(spark, tmp_path).replace("../other", spark.range(1))


def test_only_the_listed_partitions_are_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    schema = {"amount": "int", "month": "int"}
    stored_df = warehouse.replace(
        "totals", literal_table(spark, schema, [(10, 1), (20, 2), (30, 3)]), "month"
    )
    unchanged_files = [file for file in stored_df.inputFiles() if "month=1" in file]
    warehouse.replace_partitions(
        "totals", literal_table(spark, schema, [(21, 2), (40, 4)]), [2, 3, 4]
    )
    assert collect_by_key(warehouse["totals"], "month", "amount") == {
        1: 10,
        2: 21,
        4: 40,
    }
    assert set(unchanged_files) <= set(warehouse["totals"].inputFiles())
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_partitions(
            "totals", literal_table(spark, schema, [(11, 1)]), [2]
        )


@pytest.mark.parametrize("highest_wins", [True, False])
def test_upsert_deduplicates_by_key_and_returns_changes(
    spark, tmp_path, monkeypatch, highest_wins
):
    monkeypatch.setattr(
        "starloom.sources.changelog.MAX_SEGMENTS", 2 if highest_wins else 9
    )
    rng = random.Random(8)
    rows = [
        (row_no, rng.choice([None, *range(20)]), rng.randrange(100))
        for row_no in rng.sample(range(90), 90)
    ]
    table, seen, total = (
        UpsertTable(
            Warehouse(spark, tmp_path), "amounts", "key", highest_wins=highest_wins
        ),
        [],
        0,
    )
    for batch_id, batch in enumerate((rows[:30], rows[30:60], rows[:30], rows[60:])):
        changes = table.merge(
            batch_id,
            literal_table(
                spark, dict.fromkeys(("row_no", "key", "amount"), "int"), batch
            ),
        )
        total += sum(
            row["sign"] * row["amount"] for row in to_signed_rows(changes).collect()
        )
        seen += batch
        expected = {
            key: amount
            for _, key, amount in sorted(set(seen), reverse=not highest_wins)
            if key is not None
        }
        assert collect_by_key(table.read(), "key", "amount") == expected
        assert total == sum(expected.values())
    segment_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert len(segment_dirs) == (2 if highest_wins else 4)


def test_batch_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    table.merge(0, with_columns(spark.range(2), row_no="1"))
    with pytest.raises(SPARK_ERRORS):
        table.merge(2, with_columns(inject_failure(spark.range(5)), row_no="2"))
    assert (table.last_batch(), table.read().count()) == (0, 2)
    table.merge(2, with_columns(spark.range(5), row_no="2"))
    table.merge(2, with_columns(spark.range(9), row_no="3"))
    assert collect_by_key(table.read(), "id", "row_no") == dict.fromkeys(range(5), 2)
    with pytest.raises(ValueError, match="after batch 2"):
        table.merge(1, with_columns(spark.range(1), row_no="9"))


def test_jdbc_reads_are_partitioned_by_key_range_and_match_feed_schema(
    spark, monkeypatch
):
    # The database and password are fake; Spark's JDBC reader is stubbed to record its calls.
    database = Database("jdbc:test://shop", {"password": "made-up"}, connections=4)
    calls = []
    schema = dict(
        order_id="int",
        customer_id="int",
        order_date="date",
        order_status="string",
        total_amount="int",
    )

    def fake_load(_, **options):
        calls.append(options)
        if "query" in options:
            return literal_table(spark, {"lowest": "int", "highest": "int"}, [(7, 90)])
        return literal_table(spark, schema, [(7, 1, date(2025, 3, 4), "done", 5)])

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    feed = database.shop_feed(spark)
    assert dict(feed["shop_orders"].dtypes) == SHOP_SCHEMAS["shop_orders"]
    assert collect_by_key(feed["shop_orders"], "row_no", "order_date") == {
        7: "2025-03-04"
    }
    expected_options = dict(
        dbtable="orders",
        partitionColumn="order_id",
        lowerBound=7,
        upperBound=90,
        numPartitions=4,
    )
    assert calls[-1].items() >= (expected_options | {"password": "made-up"}).items()
    assert "made-up" not in json.dumps([repr(database), feed.origin])


def test_publish_requires_all_tables_and_empties_child_tables_first(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse.under(spark, str(tmp_path))
    calls = []
    warehouse.replace("dimension", spark.range(1))
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, mode, dbtable, **options: calls.append((mode, dbtable)),
    )
    monkeypatch.setattr(
        Database, "empty", lambda _, spark, table: calls.append(("empty", table))
    )
    (tmp_path / "target.json").write_text('{"url": "jdbc:test://reports"}')
    command = [
        "publish",
        "dimension",
        "fact",
        "--work-dir",
        str(tmp_path),
        "--database",
        f"{tmp_path}/target.json",
    ]
    with pytest.raises(SystemExit):
        main(command)
    warehouse.replace("fact", spark.range(1))
    main(command)
    assert calls == [
        ("empty", "fact"),
        ("empty", "dimension"),
        ("append", "dimension"),
        ("append", "fact"),
    ]


def test_emptying_table_opens_jdbc_connection_through_spark(spark):
    with pytest.raises(SPARK_ERRORS, match="No suitable driver"):
        Database("jdbc:test://reports").empty(spark, "fact")


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    table.merge(0, with_columns(spark.range(1_000_000).coalesce(1), row_no="1"))
    matched_df = table.read_matching(
        spark.range(1).union(spark.range(999_000, 1_001_000)), "id"
    )
    assert count_scanned_rows(matched_df) < 100_000
    assert matched_df.count() == 1001


@pytest.mark.parametrize("key", ["id", "format_string('CMD%07d', id)"])
def test_key_lookup_skips_rows_between_key_ranges(spark, tmp_path, key):
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    table.merge(0, with_columns(spark.range(1_000_000).coalesce(1), id=key, row_no="1"))
    keys_df = (
        spark.range(500)
        .union(spark.range(400_000, 400_500))
        .union(spark.range(985_000, 1_005_000))
    )
    matched_df = table.read_matching(with_columns(keys_df, id=key), "id")
    assert count_scanned_rows(matched_df) < 150_000
    assert matched_df.count() == 16_000


@pytest.mark.parametrize("key", ["id", "format_string('CMD%07d', id)"])
def test_key_lookup_skips_gaps_when_keys_exceed_inspection_limit(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr("starloom.operators.joins.INSPECTED_KEYS", 100)
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    table.merge(0, with_columns(spark.range(600_000), id=key, row_no="1"))
    keys_df = (
        spark.range(500)
        .union(spark.range(250_000, 250_500))
        .union(spark.range(599_500, 600_500))
    )
    matched_df = table.read_matching(with_columns(keys_df, id=key), "id")
    assert count_scanned_rows(matched_df) < 130_000
    assert matched_df.count() == 1500


@pytest.mark.parametrize("wanted", [50, 51, 900])
def test_key_filter_matches_sparse_keys_beyond_inspection_limit(
    spark, monkeypatch, wanted
):
    monkeypatch.setattr("starloom.operators.joins.INSPECTED_KEYS", 50)
    key_exprs = [
        "xxhash64(id)",
        "concat(array('', ' ', 'é', '😀', chr(39), chr(92))[id % 6], id)",
    ]
    for key in key_exprs:
        key_filter = build_key_filter(with_columns(spark.range(wanted), key=key), "key")
        assert sorted(
            row.id
            for row in key_filter(with_columns(spark.range(2000), key=key)).collect()
        ) == list(range(wanted))


def test_single_key_lookup_scans_only_one_file(spark, tmp_path, like_a_cluster):
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    history_df = table.merge(0, with_columns(spark.range(80_000), row_no="1"))
    assert (len(history_df.inputFiles()), table.notes(0)["changed_keys"]) == (8, 80_000)
    assert (
        count_scanned_rows(table.read_matching(spark.range(41_000, 41_001), "id"))
        < 20_000
    )


def test_compacting_small_batches_does_not_rewrite_large_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.sources.changelog.MAX_SEGMENTS", 3)
    table = UpsertTable(Warehouse(spark, tmp_path), "numbers", "id")
    base_files = table.merge(
        0, with_columns(spark.range(50_000), row_no="0")
    ).inputFiles()
    for batch_id in range(1, 6):
        table.merge(
            batch_id,
            with_columns(spark.range(batch_id, batch_id + 2), row_no=str(batch_id)),
        )
    assert set(base_files) <= set(table.read().inputFiles())
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3
    assert collect_by_key(table.read().filter("id < 8"), "id", "row_no") == dict(
        enumerate([0, 1, 2, 3, 4, 5, 5, 0])
    )
