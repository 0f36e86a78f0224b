"""The raw input tables and their declared schemas.

In both feeds, `row_no` is the row's position, which defines the ordering for "first" and "last", and
`landed_at` is its arrival time in UTC. Any other column may contain null, duplicate or invalid values.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import LazyTables
from starloom.session import configure_session

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def texts(*names: str) -> dict[str, str]:
    """Build a schema of string columns with the given names."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def _build_feed_schema(columns: Schema) -> dict[str, str]:
    return {"row_no": "bigint", **columns, "landed_at": "timestamp_ntz"}


# Shop tables in dependency order, parents first. The column after row_no is the table's primary key.
SHOP_SCHEMAS = {
    "shop_customers": _build_feed_schema(
        {
            "customer_id": "bigint",
            **texts(
                "full_name",
                "email",
                "phone",
                "city",
                "region",
                "registration_date",
                "gender",
                "birth_date",
            ),
        }
    ),
    "shop_products": _build_feed_schema(
        {
            "product_id": "bigint",
            **texts("product_name", "category", "sub_category", "brand", "supplier"),
            "price": "decimal(10,2)",
            "created_at": "string",
        }
    ),
    "shop_orders": _build_feed_schema(
        {
            "order_id": "bigint",
            "customer_id": "bigint",
            **texts("order_date", "order_status"),
            "total_amount": "decimal(12,2)",
        }
    ),
    "shop_order_items": _build_feed_schema(
        {
            "order_item_id": "bigint",
            "order_id": "bigint",
            "product_id": "bigint",
            "quantity": "int",
            "unit_price": "decimal(10,2)",
            "discount_rate": "decimal(5,4)",
        }
    ),
    "shop_payments": _build_feed_schema(
        {
            "payment_id": "bigint",
            "order_id": "bigint",
            **texts("payment_method", "payment_status", "payment_date"),
            "amount_paid": "decimal(12,2)",
        }
    ),
    "shop_deliveries": _build_feed_schema(
        {
            "delivery_id": "bigint",
            "order_id": "bigint",
            **texts(
                "delivery_city",
                "delivery_region",
                "delivery_status",
                "shipping_company",
            ),
            **texts("shipped_date", "delivered_date"),
        }
    ),
    "shop_returns": _build_feed_schema(
        {
            "return_id": "bigint",
            "order_id": "bigint",
            "product_id": "bigint",
            **texts("return_reason", "return_date"),
            "refund_amount": "decimal(12,2)",
        }
    ),
}

# Columns of the raw order and client files.
RAW_ORDER_COLUMNS = (
    "id_commande",
    "id_client",
    "id_produit",
    "date_commande",
    "quantite",
    "prix_unitaire",
    "statut",
    "ville_livraison",
    "mode_paiement",
    "id_livreur",
    "date_livraison",
)
RAW_CLIENT_COLUMNS = (
    "id_client",
    "nom",
    "prenom",
    "email",
    "date_naissance",
    "sexe",
    "ville",
    "telephone",
    "date_inscription",
    "canal_acquisition",
)

SCHEMAS = {
    **SHOP_SCHEMAS,
    "raw_commandes": _build_feed_schema(texts(*RAW_ORDER_COLUMNS)),
    "raw_clients": _build_feed_schema(texts(*RAW_CLIENT_COLUMNS)),
    "raw_produits": _build_feed_schema(texts("body")),
    "ref_regions": {
        "row_no": "bigint",
        **texts(
            "code_ville", "nom_ville_standard", "province", "region_admin", "zone_geo"
        ),
        **texts("population", "code_postal"),
        "alias_ville": "array<string>",
        "alias_region": "array<string>",
    },
    "ref_livreurs": texts(
        "id_livreur", "nom_livreur", "type_transport", "zone_couverture"
    ),
}


def get_primary_key(table: str) -> str:
    """Return the primary key column of a shop table."""
    return list(SHOP_SCHEMAS[table])[1]


def parents(table: str) -> dict[str, str]:
    """Map each foreign key column of a shop table to the table it references."""
    return {
        get_primary_key(other): other
        for other in SHOP_SCHEMAS
        if other != table and get_primary_key(other) in SHOP_SCHEMAS[table]
    }


class Feed(LazyTables):
    """Raw tables by name. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        origin: str = "memory",
    ) -> None:
        super().__init__(configure_session(spark), load_table)
        self.origin = origin

    @classmethod
    def from_parquet(cls, spark: SparkSession, input_dir: str) -> "Feed":
        """Create a feed that reads each table from `<input_dir>/<table>.parquet`, a file or a directory."""

        def load_table(name: str) -> DataFrame:
            return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
                f"{input_dir}/{name}.parquet"
            )

        return cls(spark, load_table, origin=str(input_dir))
