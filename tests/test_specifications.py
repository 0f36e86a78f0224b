"""Check every query against its SQL specification, using fuzzed copies of the sample tables and empty feeds."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starloom.cli import discover_queries
from starloom.sources.feed import SCHEMAS
from tests.support import assert_matches_spec, get_physical_plan, write_tables

QUERIES = discover_queries()
FEED_TABLES = [table for table in SCHEMAS if not table.startswith("ref_")]

# Synthetic test values, deliberately malformed or on a boundary.
EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "NA",
        "Unknown",
        "all",
        "-1",
        'a,"b"\\\r\nc',
        "😀" * 130,
        "0.0001",
        "2019-12-31",
        "29/02/2024",
    ],
    "bigint": [0, -1, 2**63 - 1, -(2**63)],
    "int": [0, -5, 100_000],
    "decimal(10,2)": [Decimal("0.01"), Decimal(50000), Decimal("50000.01")],
    "decimal(12,2)": [
        Decimal("0.01"),
        Decimal("9999999999.99"),
        Decimal("-9999999999.99"),
    ],
    "decimal(5,4)": [Decimal("0.8"), Decimal("0.8001"), Decimal("-0.0001")],
}


def fuzz_rows(rows, schema, rng):
    """Return the rows with nulls, edge cases, one skewed value per column, duplicates and random row numbers."""
    skew_values = rng.choice(rows)
    data_columns = [name for name in schema if name not in ("row_no", "landed_at")]

    def fuzz_value(row, name):
        candidates = [
            row[name],
            skew_values[name],
            rng.choice(rows)[name],
            None,
            rng.choice(EDGE_CASE_VALUES[schema[name]]),
        ]
        return rng.choices(candidates, [85, 6, 3, 3, 3])[0]

    fuzzed_rows = [
        row | {name: fuzz_value(row, name) for name in data_columns} for row in rows
    ]
    sampled_rows = rng.choices(rows + fuzzed_rows, k=len(rows))
    duplicate_rows = [
        row | {"landed_at": rng.choice(rows)["landed_at"]} for row in sampled_rows
    ]
    row_numbers = rng.sample(range(-len(rows), 10 * len(rows)), 2 * len(rows))
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(fuzzed_rows + duplicate_rows, row_numbers)
    ]


@pytest.fixture(scope="module", params=["rough", "empty"])
def data_dir(request, small_data, tmp_path_factory):
    tables = {
        table: pq.read_table(f"{small_data}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    rng = random.Random(9)
    for table in FEED_TABLES:
        tables[table] = (
            fuzz_rows(tables[table], SCHEMAS[table], rng)
            if request.param == "rough"
            else []
        )
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries' results and physical plans, computed concurrently as the tests run."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.toArrow(), get_physical_plan(df)

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("year", ["0001", "1582", "9998"])
@pytest.mark.parametrize(
    "name", ["shop_dim_date", "shop_segment_history", "stream_return_windows"]
)
def test_extreme_dates_use_proleptic_gregorian_calendar(spark, tmp_path, name, year):
    orders = [dict(order_date=f"10/10/{year}")]
    returns = [dict(return_date=f"Oct 16 {year}")]
    input_dir = write_tables(tmp_path, shop_orders=orders, shop_returns=returns)
    assert_matches_spec(QUERIES[name](spark, input_dir).toArrow(), name, input_dir)
