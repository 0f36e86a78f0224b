"""Read and write feed files: CSV directories for orders, clients and cities, and JSON for catalog exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_for_each
from starloom.operators.frames import observe_row_count, with_columns
from starloom.sources.csv_files import read_csv, write_csv
from starloom.sources.feed import (
    RAW_CLIENT_COLUMNS,
    RAW_ORDER_COLUMNS,
    SCHEMAS,
    Feed,
    to_ddl,
)
from starloom.sources.files import reserve_output_path
from starloom.sources.plain_files import read_documents, read_text_table

CATALOG_TABLE = "raw_produits"
FILE_TABLES = ("raw_commandes", "raw_clients", "ref_regions", CATALOG_TABLE)


def write_files(
    feed: Feed, output_dir: str, tables: Iterable[str] = FILE_TABLES
) -> dict[str, int]:
    """Write tables to `output_dir` without `landed_at` and return the row count of each.

    Array columns are serialized as JSON strings. Each catalog export is one JSON line: {"row_no", "body"}.
    """

    def write_table(table: str) -> int:
        df = feed[table].select(*_file_schema(table))
        if table != CATALOG_TABLE:
            return write_csv(
                with_columns(
                    df, **{name: f"to_json({name})" for name in _array_columns(table)}
                ),
                f"{output_dir}/{table}",
            )
        df, get_row_count = observe_row_count(df)
        df.write.json(
            reserve_output_path(feed.spark, f"{output_dir}/{table}"), mode="overwrite"
        )
        return get_row_count()

    return run_for_each(feed.spark, tables, write_table)


def read_file(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one table from its files. Only `row_no` and array columns are parsed."""
    schema = _file_schema(table)
    array_columns = _array_columns(table)
    if table == CATALOG_TABLE:
        return spark.read.json(
            f"{input_dir}/{table}", schema=to_ddl(schema), mode="FAILFAST"
        )
    raw = read_csv(
        spark, f"{input_dir}/{table}", schema | dict.fromkeys(array_columns, "string")
    )
    return _parse_array_columns(raw, table)


def read_external_feed(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> Feed:
    """Read an externally produced feed that has no row numbers. A table's files are ordered by file name.

    `input_dir` contains `commandes*.csv`, `clients*.csv`, `regions*.csv`, `livreurs*.csv` and one
    `produits*.json` per catalog export. The two region alias columns are optional. If no order or
    client field contains a line break, disable `multiline` so that large files are read in parallel.
    """

    def read_table(table: str) -> DataFrame:
        match table:
            case "raw_commandes":
                return read_text_table(
                    spark, f"{input_dir}/commandes*.csv", RAW_ORDER_COLUMNS, multiline
                )
            case "raw_clients":
                return read_text_table(
                    spark, f"{input_dir}/clients*.csv", RAW_CLIENT_COLUMNS, multiline
                )
            case "raw_produits":
                return read_documents(spark, f"{input_dir}/produits*.json")
            case "ref_livreurs":
                return read_csv(
                    spark, f"{input_dir}/livreurs*.csv", SCHEMAS[table], lineSep=None
                )
            case "ref_regions":
                header = spark.read.csv(
                    f"{input_dir}/regions*.csv", header=True
                ).columns
                cities = read_text_table(spark, f"{input_dir}/regions*.csv", header)
                alias_defaults = {
                    name: "'[]'" for name in _array_columns(table) if name not in header
                }
                return _parse_array_columns(
                    with_columns(cities, **alias_defaults), table
                )
        raise KeyError(table)

    return Feed(spark, read_table, origin=input_dir)


def _parse_array_columns(df: DataFrame, table: str) -> DataFrame:
    return with_columns(
        df,
        **{
            name: f"from_json({name}, '{SCHEMAS[table][name]}')"
            for name in _array_columns(table)
        },
    )


def _file_schema(table: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name != "landed_at"
    }


def _array_columns(table: str) -> list[str]:
    return [
        name
        for name, data_type in SCHEMAS[table].items()
        if data_type.startswith("array")
    ]
