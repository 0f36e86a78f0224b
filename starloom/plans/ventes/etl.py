"""File-based ETL job: read and clean the CSV and JSON files, then build and load the order star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.operators.frames import literal_table
from starloom.plans.policy import AS_OF
from starloom.plans.ventes.files import FILE_TABLES, read_file
from starloom.plans.ventes.quality import compute_rule_metrics
from starloom.plans.ventes.star import DIMENSIONS, FACT, OrderStar
from starloom.sources.feed import Feed
from starloom.sources.run_log import RunLog
from starloom.sources.scratch import staging_area
from starloom.sources.warehouse import Warehouse

# Maps each input item in the run summary to the (source, rule) metric that provides its row count.
_INPUT_METRICS = {
    "commandes_raw": ("commandes", "rows_in"),
    "clients_raw": ("clients", "rows_in"),
    "produits_raw": ("produits", "rows_in"),
    "commandes_nettoyees": ("commandes", "rows_out"),
    "clients_nettoyes": ("clients", "rows_out"),
}


def extract(spark: SparkSession, input_dir: str, courier_list: DataFrame) -> Feed:
    """Read a feed from a directory in the `files.write_files` layout. Fails fast if a file is missing."""
    tables = {table: read_file(spark, input_dir, table) for table in FILE_TABLES} | {
        "ref_livreurs": courier_list
    }
    return Feed(spark, tables.__getitem__, origin=input_dir)


def run(feed: Feed, work_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Load the star schema into `<work_dir>/warehouse`, log to `<work_dir>/logs` and return the row counts.

    Every table is fully overwritten, so an interrupted run can safely be rerun.
    """
    spark = feed.spark
    log = RunLog(spark, f"{work_dir}/logs", "run")
    log.note(f"reading {feed.origin}")
    star = OrderStar(feed, as_of, f"{work_dir}/catalog")
    warehouse = Warehouse.under(spark, work_dir)
    with staging_area(spark):
        cleaned = star.several(["latest_orders", "clients", "entries"]).values()
        tasks = {
            "metrics": lambda: compute_rule_metrics(feed, *cleaned).collect(),
            "load": lambda: star.load(warehouse),
        }
        metrics = {
            (source, rule): count
            for source, rule, count in sorted(run_concurrently(spark, tasks)["metrics"])
        }
    for (source, rule), count in metrics.items():
        log.note(f"{source}, {rule}: {count} rows")

    loaded_counts = warehouse.row_counts([*DIMENSIONS, FACT])
    for table, count in loaded_counts.items():
        log.note(f"{table}: {count} rows loaded")
    counts = {
        item: metrics[metric] for item, metric in _INPUT_METRICS.items()
    } | loaded_counts
    log.finish(source=feed.origin, destination=warehouse.root, row_counts=counts)
    return literal_table(
        spark, {"item": "string", "row_count": "bigint"}, counts.items()
    )
