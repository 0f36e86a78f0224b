"""Helpers for building small test feeds and inspecting results. All names and addresses are fictitious."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.session import configured
from starloom.sources.feed import SCHEMAS, Feed
from starloom.specification import build_duckdb_sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}

# A valid default row for each table. Tests specify only the values they override.
DEFAULT_ROWS = {
    "shop_customers": dict(
        customer_id=1,
        full_name="Ana Vel",
        city="Zelmara",
        registration_date="2024-01-01",
    ),
    "shop_products": dict(
        product_id=1,
        product_name="Tea",
        category="Food",
        sub_category="Drinks",
        price="10",
    ),
    "shop_orders": dict(
        order_id=1,
        customer_id=1,
        order_date="2025-03-10",
        order_status="done",
        total_amount="10",
    ),
    "shop_order_items": dict(
        order_item_id=1, order_id=1, product_id=1, quantity=1, unit_price="10"
    ),
    "shop_payments": dict(
        payment_id=1,
        order_id=1,
        payment_method="Wallet",
        payment_status="paid",
        amount_paid="10",
    ),
    "shop_deliveries": dict(
        delivery_id=1,
        order_id=1,
        delivery_city="Zelmara",
        delivery_status="delivered",
        shipping_company="Swift",
        shipped_date="2025-03-11",
        delivered_date="2025-03-12",
    ),
    "shop_returns": dict(
        return_id=1,
        order_id=1,
        product_id=1,
        return_date="2025-03-20",
        refund_amount="10",
    ),
    "raw_commandes": dict(
        id_commande="O1",
        id_client="C1",
        id_produit="P1",
        date_commande="2025-06-10",
        quantite="1",
        prix_unitaire="100",
        statut="livré",
        ville_livraison="Zelmara",
        id_livreur="L1",
        date_livraison="2025-06-12",
    ),
    "raw_clients": dict(
        id_client="C1", email="ana@mail.test", date_inscription="2024-01-01"
    ),
    "raw_produits": dict(
        body='{"produits": [{"id_produit": "P1", "nom": "Thé", "categorie": "food"}]}'
    ),
    "ref_regions": dict(
        code_ville="ZE",
        nom_ville_standard="Zelmara",
        region_admin="Nord-Est",
        zone_geo="Nord",
    ),
    "ref_livreurs": dict(
        id_livreur="L1",
        nom_livreur="Omar Vel",
        type_transport="Moto",
        zone_couverture="Nord-Est",
    ),
}


def write_table(path: Path, table_name: str, rows) -> None:
    """Write rows to Parquet, merging each over the table's default row. `row_no` is sequential unless overridden."""
    schema = SCHEMAS[table_name]
    merged_rows = [
        {
            "row_no": row_no,
            "landed_at": datetime(2025, 7, 1),
            **DEFAULT_ROWS[table_name],
            **row,
        }
        for row_no, row in enumerate(rows, 1)
    ]
    assert all(name in schema for row in rows for name in row)
    columns = {}
    for name, data_type in schema.items():
        values = [row.get(name) for row in merged_rows]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every feed table to `data_dir` and return its path. Omitted tables get a single default row."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [{}])
        )
    return str(data_dir)


def make_feed(spark, base_dir: Path, **tables) -> Feed:
    return Feed.from_parquet(spark, write_tables(base_dir / "data", **tables))


def collect_multiset(df, *columns) -> Counter:
    """Collect rows as a multiset of tuples, with floats rounded."""
    return _to_multiset((df.select(*columns) if columns else df).collect())


def collect_by_key(df, key: str, *columns) -> dict:
    """Collect a dict mapping each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def evaluate(spark, expression: str, **columns) -> list:
    """Evaluate a SQL expression over the given columns and return the results in input order."""
    table = pa.table({"place": range(len(next(iter(columns.values())))), **columns})
    rows = (
        spark.createDataFrame(table)
        .repartition(2)
        .selectExpr("place", expression)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def execute_and_get_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and count the rows read by Parquet scans."""
    return sum(
        _get_metric(node, "numOutputRows")
        for node in _get_executed_plan_nodes(df)
        if "parquet" in node.nodeName()
    )


def count_shuffled_rows(df, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles whose schema includes `column`."""
    exchanges = [
        node for node in _get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        _get_metric(node, "shuffleRecordsWritten")
        for node in exchanges
        if column in node.schema().fieldNames()
    )


def _get_executed_plan_nodes(df) -> list:
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def get_physical_plan(df) -> str:
    """Return the physical plan, including any AQE changes if the DataFrame has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_spec_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(build_duckdb_sql(query_name)).to_arrow_table()


def assert_matches_spec(actual: pa.Table, query_name: str, data_dir: str) -> None:
    expected = run_spec_query(query_name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _to_multiset(map(dict.values, actual.to_pylist())) == _to_multiset(
        map(dict.values, expected.to_pylist())
    )


def _to_multiset(rows) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
