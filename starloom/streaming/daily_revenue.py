"""Revenue from delivered orders by day and city, updated as orders are created, amended or cancelled."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import MONEY_TYPE
from starloom.operators.frames import project
from starloom.plans.ventes.cleaning import filter_valid_orders
from starloom.plans.ventes.fact import AMOUNT_WITH_TAX
from starloom.plans.ventes.incremental import IncrementalOrders
from starloom.sources.changelog import to_signed_rows
from starloom.sources.warehouse import Warehouse
from starloom.streaming.totals import RunningTotals

TOTALS = RunningTotals(
    "daily_revenue",
    ("date_commande", "ville_livraison"),
    "nb_commandes",
    {"ca_ttc": MONEY_TYPE},
)


class DailyRevenue:
    """Maintains daily revenue. A newer version of an order, even an invalid one, retracts its prior contribution."""

    def __init__(self, warehouse: Warehouse, city_list: DataFrame) -> None:
        self._warehouse = warehouse
        self._city_list = city_list
        self._orders = IncrementalOrders(warehouse, "daily_revenue_orders")

    def apply_batch(self, raw_orders_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of raw orders and apply the resulting deltas to the totals."""
        changes_df = to_signed_rows(self._orders.merge(batch_id, raw_orders_df))
        delivered_df = filter_valid_orders(changes_df, self._city_list).filter(
            "statut = 'livré'"
        )
        deltas_df = project(
            delivered_df,
            *TOTALS.by,
            nb_commandes="sign",
            ca_ttc=f"sign * {AMOUNT_WITH_TAX}",
        )
        TOTALS.add(self._warehouse, batch_id, deltas_df)

    def totals(self) -> DataFrame:
        """Return the order count and revenue including tax for each day and city with delivered orders."""
        return self._warehouse[TOTALS.table]
