"""CSV exports for the order dashboard."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_for_each
from starloom.operators.frames import literal_table
from starloom.plans.ventes import marts, reports
from starloom.plans.ventes.orders import WarehouseOrders
from starloom.sources.csv_files import write_ordered_csv
from starloom.sources.scratch import staging_area
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Export name -> (report function, {sort column: sort direction}).
EXPORTS = {
    "kpis": (reports.kpis, {}),
    "ca_mensuel": (marts.monthly, {"annee": F.asc, "mois": F.asc}),
    "ca_region": (reports.revenue_by_city, {"ca_ttc": F.desc}),
    "top_produits_ville": (reports.top_products_in_city, {"rang": F.asc}),
    "segments_clients": (reports.percentile_segments, {"panier_moyen": F.desc}),
    "taux_retour_categorie": (reports.return_rates, {"taux_retour_pct": F.desc}),
    "ramadan_food": (reports.ramadan_months, {"annee": F.asc, "mois": F.asc}),
    "livraison_retours": (reports.courier_scorecard, {"delai_moyen": F.asc}),
}

_SUMMARY_SCHEMA = {
    "export_name": "string",
    "row_count": "bigint",
    "succeeded": "boolean",
}


def export_dashboard(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Overwrite each `<output_dir>/<export>` with one sorted CSV file and return its row count and status.

    The job fails if the warehouse is not loaded. A failed export is logged and does not stop the others.
    """
    orders = WarehouseOrders(warehouse)

    def export_report(name: str) -> tuple[str, int, bool]:
        build_report, sort_order = EXPORTS[name]
        try:
            count = write_ordered_csv(
                build_report(orders),
                f"{output_dir}/{name}",
                [direction(column) for column, direction in sort_order.items()],
            )
        except (PySparkException, Py4JJavaError, OSError):
            logger.exception("Export %s failed", name)
            return name, 0, False
        logger.info("Exported %d rows to %s/%s", count, output_dir, name)
        return name, count, True

    with staging_area(warehouse.spark):
        results = run_for_each(warehouse.spark, EXPORTS, export_report).values()
    logger.info("Exported %d rows in total", sum(count for _, count, _ in results))
    return literal_table(warehouse.spark, _SUMMARY_SCHEMA, results)
