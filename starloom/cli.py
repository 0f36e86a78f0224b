"""Clean retail feeds, load their star schemas and report on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.models import queries as model_queries
from starloom.plans.shop import marts as shop_marts
from starloom.plans.shop import queries as shop_queries
from starloom.plans.shop.etl import ShopEtl
from starloom.plans.shop.quality import quality_checks
from starloom.plans.shop.sales import WarehouseSales
from starloom.plans.ventes import etl as ventes_etl
from starloom.plans.ventes import marts as ventes_marts
from starloom.plans.ventes import queries as ventes_queries
from starloom.plans.ventes.export import export_dashboard
from starloom.plans.ventes.files import read_external_feed
from starloom.plans.ventes.orders import WarehouseOrders
from starloom.plans.ventes.quality import run_integrity_checks
from starloom.session import build_session
from starloom.sources.feed import Feed
from starloom.sources.files import MissingTableError
from starloom.sources.jdbc import Database
from starloom.sources.warehouse import Warehouse
from starloom.streaming import queries as streaming_queries

Arguments = argparse.Namespace

_DATABASE_FILE_HELP = 'JSON file with the JDBC "url" and any "options", which keeps passwords off the command line'


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each takes a SparkSession and a raw table directory."""
    return {
        name: function
        for module in (shop_queries, ventes_queries, streaming_queries, model_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show its result or write it to a new directory."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = arguments.run(build_session(arguments.master), arguments)
    except (MissingTableError, FileExistsError, ValueError) as error:
        parser.exit(1, f"starloom: {error}\n")
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.show, truncate=False)


def _run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    query = discover_queries()[arguments.name]
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    return (
        query(spark, arguments.data, work_dir=arguments.work_dir)
        if accepts_work_dir
        else query(spark, arguments.data)
    )


def _run_shop_step(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    job = ShopEtl(spark, arguments.work_dir)
    match arguments.step:
        case "extract":
            job.extract(
                _load_database_config(arguments).shop_feed(spark)
                if arguments.database
                else _feed(spark, arguments)
            )
        case "transform":
            job.transform(_feed(spark, arguments)["ref_regions"])
        case "load":
            return job.load()
        case "marts":
            return shop_marts.refresh_marts(job.warehouse)
        case "checks":
            return quality_checks(job.warehouse)
    return None


def _run_ventes_step(spark: SparkSession, arguments: Arguments) -> DataFrame:
    warehouse = Warehouse.under(spark, arguments.work_dir)
    match arguments.step:
        case "load":
            multiline = not arguments.single_line
            feed = (
                read_external_feed(spark, arguments.files, multiline)
                if arguments.files
                else _feed(spark, arguments)
            )
            return ventes_etl.run(feed, arguments.work_dir)
        case "marts":
            return ventes_marts.refresh_marts(warehouse)
        case "export":
            return export_dashboard(warehouse, f"{arguments.work_dir}/exports")
    return run_integrity_checks(warehouse)


def _ask(spark: SparkSession, arguments: Arguments) -> DataFrame:
    view_cls = WarehouseSales if arguments.star == "shop" else WarehouseOrders
    facts = view_cls(Warehouse.under(spark, arguments.work_dir))
    summary_df = facts.summarize(arguments.measures, arguments.by, arguments.where)
    return summary_df.orderBy(*arguments.by) if arguments.by else summary_df


def _run_sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    Warehouse.under(spark, arguments.work_dir).create_views()
    return spark.sql(arguments.statement)


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    _load_database_config(arguments).publish(
        Warehouse.under(spark, arguments.work_dir), arguments.tables
    )


def _load_database_config(arguments: Arguments) -> Database:
    return Database(**json.loads(Path(arguments.database).read_text("utf-8")))


def _feed(spark: SparkSession, arguments: Arguments) -> Feed:
    if not arguments.data:
        raise ValueError(f"The step {arguments.step} needs --data")
    return Feed.from_parquet(spark, arguments.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    def add_command(
        name: str, handler: Callable, summary: str, needs_work_dir: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--work-dir",
            required=needs_work_dir,
            help="folder of the warehouse, stage files and logs",
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the result to show",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
        return subparser

    query = add_command(
        "query", _run_query, "run one query on the raw tables", needs_work_dir=False
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of raw Parquet tables")

    shop = add_command("shop", _run_shop_step, "run one step of the shop job")
    shop.add_argument(
        "step", choices=["extract", "transform", "load", "marts", "checks"]
    )
    shop.add_argument(
        "--data", help="folder of raw Parquet tables, for extract and transform"
    )
    shop.add_argument(
        "--database",
        metavar="FILE",
        help=f"extract from a database instead: {_DATABASE_FILE_HELP}",
    )

    ventes = add_command("ventes", _run_ventes_step, "run one step of the file job")
    ventes.add_argument("step", choices=["load", "marts", "export", "checks"])
    ventes.add_argument("--data", help="folder of raw Parquet tables to load")
    ventes.add_argument(
        "--files", help="folder of plain CSV and JSON files to load instead"
    )
    ventes.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV cell has a line break; split large files",
    )

    ask = add_command("ask", _ask, "ask a loaded warehouse for measures by dimensions")
    ask.add_argument("star", choices=["shop", "ventes"])
    ask.add_argument("measures", nargs="+")
    ask.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    ask.add_argument(
        "--where", default="true", help="SQL condition on dimensions and columns"
    )

    sql = add_command(
        "sql", _run_sql, "run Spark SQL on the tables of a loaded warehouse"
    )
    sql.add_argument("statement")

    publish = add_command(
        "publish", _publish, "copy warehouse tables into a database, in the given order"
    )
    publish.add_argument("tables", nargs="+")
    publish.add_argument(
        "--database", required=True, metavar="FILE", help=_DATABASE_FILE_HELP
    )
    return parser
