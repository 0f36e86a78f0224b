"""JDBC source for shop tables and sink for warehouse tables."""

from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import literal
from starloom.operators.frames import with_columns, project
from starloom.sources.feed import SHOP_SCHEMAS, Feed, get_primary_key
from starloom.sources.warehouse import Warehouse

FETCH_SIZE = 5000


@dataclass(frozen=True)
class Database:
    """A JDBC URL, additional Spark JDBC options such as `user`, and a per-table connection limit.

    The URL and options may contain passwords, so only `name` is ever displayed or logged.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    name: str = "database"

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column `key`."""

        def load(**options: object) -> DataFrame:
            options = {"fetchsize": FETCH_SIZE, **self.options, **options}
            return spark.read.load(format="jdbc", url=self.url, **options)

        min_key, max_key = load(
            query=f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        ).first()
        if min_key is None:
            return load(dbtable=table)
        bounds = {"lowerBound": int(min_key), "upperBound": int(max_key)}
        return load(
            dbtable=table, partitionColumn=key, numPartitions=self.connections, **bounds
        )

    def shop_feed(
        self, spark: SparkSession, table_names: Mapping[str, str] | None = None
    ) -> Feed:
        """Create a feed for extracting the seven shop tables.

        Source names come from `table_names` and default to the table name without the `shop_` prefix.
        A database has no row order or arrival time, so the primary key and current time are used instead.
        """
        now = literal(datetime.now(timezone.utc).replace(tzinfo=None).isoformat())

        def load_table(table: str) -> DataFrame:
            df = self.read(
                spark,
                (table_names or {}).get(table, table.removeprefix("shop_")),
                get_primary_key(table),
            )
            df = with_columns(df, row_no=get_primary_key(table), landed_at=now)
            return project(
                df,
                **{
                    name: f"CAST({name} AS {dtype})"
                    for name, dtype in SHOP_SCHEMAS[table].items()
                },
            )

        return Feed(spark, load_table, origin=self.name)

    def publish(self, warehouse: Warehouse, tables: Iterable[str]) -> None:
        """Fully refresh the target tables from the warehouse. List dimensions before their fact table.

        Tables are emptied in reverse order and then loaded in order, so foreign key constraints hold
        throughout. Existing table definitions are preserved and missing tables are created. If
        interrupted, publish again.
        """
        source_dfs = {table: warehouse[table] for table in tables}
        for table in reversed(source_dfs):
            self.empty(warehouse.spark, table)
        options = {
            "batchsize": FETCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
        }
        for table, df in source_dfs.items():
            df.write.save(
                format="jdbc", mode="append", url=self.url, dbtable=table, **options
            )

    def empty(self, spark: SparkSession, table: str) -> None:
        """Delete all rows if the table exists. Databases reject TRUNCATE on tables referenced by a foreign key."""
        jvm = spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        settings = {
            name: str(value)
            for name, value in {
                **self.options,
                "url": self.url,
                "dbtable": table,
            }.items()
        }
        options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(settings))
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        with closing(connection):
            if jdbc.JdbcUtils.tableExists(connection, options):
                connection.createStatement().executeUpdate(f"DELETE FROM {table}")
