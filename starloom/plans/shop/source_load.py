"""Load the raw feed into typed source tables, enforcing primary and foreign key constraints."""

from pyspark.sql import DataFrame

from starloom.concurrency import LazyTables
from starloom.functions.dates import parse_date
from starloom.functions.sql import literal
from starloom.functions.text import empty_to_null
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import aggregate, with_columns, union_all
from starloom.operators.joins import skew_aware_join
from starloom.sources.feed import SHOP_SCHEMAS, Feed, get_primary_key, parents
from starloom.sources.warehouse import Warehouse

# Date formats supported by the source system.
SOURCE_DATE_FORMS = (1, 2, 3, 4, 6)


def load_source_tables(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Overwrite the seven typed tables, parent tables first, and return load statistics per table.

    A row is ignored if its primary key is null or already loaded, or if a foreign key has no loaded parent row.
    """

    def load_table(table: str) -> DataFrame:
        df = feed[table].filter(f"{get_primary_key(table)} IS NOT NULL")
        for foreign_key, parent in parents(table).items():
            df = skew_aware_join(
                df, loaded_tables[parent].select(foreign_key), foreign_key, "left_semi"
            )
        return warehouse.replace(
            table, _cast_to_schema(table, first_per_key(df, [get_primary_key(table)]))
        )

    loaded_tables = LazyTables(feed.spark, load_table)
    stats = []
    for table, loaded_df in loaded_tables.several(SHOP_SCHEMAS).items():
        null_dates = (
            " + ".join(f"count_if({name} IS NULL)" for name in _date_columns(table))
            or "0L"
        )
        stats.append(
            aggregate(feed[table], table_name=literal(table), rows_in="count(*)")
        )
        stats.append(
            aggregate(
                loaded_df,
                table_name=literal(table),
                rows_loaded="count(*)",
                null_dates=null_dates,
            )
        )
    return aggregate(
        union_all(stats),
        ["table_name"],
        rows_in="sum(rows_in)",
        rows_loaded="sum(rows_loaded)",
        rows_ignored="sum(rows_in) - sum(rows_loaded)",
        null_dates="sum(null_dates)",
    )


def _date_columns(table: str) -> list[str]:
    return [
        name
        for name in SHOP_SCHEMAS[table]
        if name.endswith("_date") or name == "created_at"
    ]


def _cast_to_schema(table: str, df: DataFrame) -> DataFrame:
    schema = SHOP_SCHEMAS[table]
    string_exprs = {
        name: empty_to_null(name)
        for name, data_type in schema.items()
        if data_type == "string"
    }
    date_exprs = {
        name: parse_date(name, SOURCE_DATE_FORMS) for name in _date_columns(table)
    }
    return with_columns(df, **(string_exprs | date_exprs)).select(*schema)
