"""Parse JSON catalog exports: documents of the form {"produits": [{...}, ...]}."""

import logging

from pyspark.sql import DataFrame

from starloom.functions.numbers import parse_number
from starloom.functions.sql import literal
from starloom.operators.frames import with_columns, observe_metrics, project
from starloom.sources.feed import to_ddl, texts
from starloom.sources.files import reserve_output_path
from starloom.sources.scratch import staging_path

logger = logging.getLogger(__name__)

# The price may be a number or a string; a variant holds either without losing precision.
ENTRY_SCHEMA = {
    **texts(
        "id_produit", "nom", "categorie", "sous_categorie", "marque", "fournisseur"
    ),
    "prix_catalogue": "variant",
    **texts("origine_pays", "date_creation", "actif"),
}

_ENVELOPE_SCHEMA = f"document struct<produits array<struct<{to_ddl(ENTRY_SCHEMA)}>>>, seal bigint, damage string"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Replace `body` with `entries`, the parsed product array, which is null for malformed documents.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an envelope whose last field, a checksum, is only reached if the whole body is valid.
    """
    envelope_sql = (
        """concat('{"document":', body, ',"seal":', string(xxhash64(body)), '}')"""
    )
    parsed_df = with_columns(
        documents_df,
        envelope=f"from_json({envelope_sql}, {literal(_ENVELOPE_SCHEMA)}, {_STRICT_JSON})",
        expected_seal="xxhash64(body)",
    )
    valid_condition = (
        "envelope.damage IS NULL AND envelope.seal = expected_seal"
        " AND forall(envelope.document.produits, entry -> entry IS NOT NULL)"
    )
    entries_df = with_columns(
        parsed_df, entries=f"IF({valid_condition}, envelope.document.produits, NULL)"
    )
    return entries_df.drop("body", "envelope", "expected_seal")


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Explode documents into one row per product, with the other document columns and a 1-based `entry_no`.

    Empty and malformed documents each yield one row with a null `entry_no`; `is_readable` distinguishes them.
    """
    parsed_df = parse_documents(documents_df)
    document_columns = [name for name in parsed_df.columns if name != "entries"]
    exploded_df = project(parsed_df, "*", is_readable="entries IS NOT NULL").selectExpr(
        *document_columns, "is_readable", "posexplode_outer(entries) AS (place, entry)"
    )
    fields = {name: f"string(entry.{name})" for name in ENTRY_SCHEMA}
    entries_df = project(
        exploded_df,
        *document_columns,
        entry_no="place + 1",
        **fields,
        is_readable="is_readable",
    )
    return with_columns(entries_df, prix_catalogue=parse_number("prix_catalogue"))


def extract_catalog_entries(documents_df: DataFrame) -> DataFrame:
    """Return the product entries from all valid documents."""
    return (
        flatten_documents(documents_df)
        .filter("entry_no IS NOT NULL")
        .drop("is_readable")
    )


def read_catalog(documents_df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `extract_catalog_entries`, but materialize the result at `path` (default: the scratch directory).

    The same pass logs the counts and records malformed documents, by `row_no`, in the
    `is_readable=false` partition.
    """
    spark = documents_df.sparkSession
    path = reserve_output_path(spark, path) if path else staging_path(spark, "catalog")
    flattened_df, counts = observe_metrics(
        flatten_documents(documents_df),
        entries="count(entry_no)",
        unreadable="count_if(NOT is_readable)",
        first_unreadable="min(IF(is_readable, NULL, row_no))",
    )
    flattened_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "is_readable"
    )
    logger.info("Read %d catalog entries", counts.get["entries"])
    if unreadable_count := counts.get["unreadable"]:
        message = "%d catalog documents are unreadable, the first at row_no %d; all are listed in %s/is_readable=false"
        logger.warning(message, unreadable_count, counts.get["first_unreadable"], path)
    entry_schema = flattened_df.drop("is_readable").schema
    return (
        spark.read.schema(entry_schema)
        .parquet(path)
        .filter("entry_no IS NOT NULL")
        .select(*entry_schema.names)
    )
