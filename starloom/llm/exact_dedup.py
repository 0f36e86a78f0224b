"""Incremental exact deduplication of a folder of documents, using streaming state that never expires.

Only DataFrame functions run on the executors.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.llm.documents import ROW_KEY, keep_distinct_documents
from starloom.llm.workspace import workspace
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    literal_table,
    project,
)
from starloom.operators.joins import skew_aware_join
from starloom.session import configured, configure_session
from starloom.sources.files import Folder
from starloom.sources.scratch import stage, staging_path

_NORMALIZED_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
SHA256_EXPR = f"sha2({_NORMALIZED_TEXT_EXPR}, 256)"

_CONTENT_SCHEMA = "doc_id long, text string"
_LOCATOR_EXPR = "concat(_metadata.file_path, '#', _metadata.row_index)"
_LEDGER_SCHEMA = "digest string, doc_id long, locator string, row_key string"
_ENTRY_AGGREGATES = {"keeper": "max(struct(doc_id, locator))", "group_size": "count(*)"}
_ENTRY_TYPES = {
    "digest": "string",
    "keeper": "struct<doc_id: long, locator: string>",
    "group_size": "long",
}
_STATE_STORE_CONF = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": "256",
        "rocksdb.trackTotalNumberOfRows": "false",
        "unloadOnCommit": "true",
    }.items()
}


class DigestRegistry:
    """Tracks every distinct text ingested from `source`, a Parquet file or folder with doc_id and text columns.

    Texts are compared after ASCII lowercasing, with null treated as empty. State is stored in RocksDB
    and checkpointed under `state_dir`. It holds no text, only each digest's row count and the id and
    locator (file path and row index) of the retained row. Files must not change once they have been
    ingested. `digest` is a SQL expression over `text` that must give equal values for equal texts.
    Hash collisions slow down processing but never merge different texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: str = SHA256_EXPR,
    ) -> None:
        self.spark = configure_session(spark)
        self._source = source
        self._state_dir = state_dir
        self._digest = digest

    def ingest(self) -> None:
        """Ingest the files added since the last call. If interrupted, call again to resume."""
        # Without maxFileAge, a new file with an old modification time would be skipped.
        source_stream = (
            self.spark.readStream.schema(_CONTENT_SCHEMA)
            .option("maxFileAge", "36500d")
            .parquet(self._source_pattern())
        )
        hashed = project(
            source_stream,
            "doc_id",
            digest=f"string({self._digest})",
            locator=_LOCATOR_EXPR,
            row_key=ROW_KEY,
        )
        self._drain(
            hashed.writeStream.format("parquet").option(
                "path", f"{self._state_dir}/ledger"
            ),
            "arrivals",
        )
        ledger = self.spark.readStream.schema(_LEDGER_SCHEMA).parquet(
            f"{self._state_dir}/ledger"
        )
        entries = aggregate(ledger, ["digest"], **_ENTRY_AGGREGATES)
        with configured(self.spark, _STATE_STORE_CONF):
            self._drain(
                entries.writeStream.outputMode("update").format("noop"), "state"
            )

    def entries(self) -> DataFrame:
        """Read the state store entries: digest, keeper (doc_id and locator) and group_size."""
        if not Folder(self.spark, f"{self._state_dir}/state/commits").names():
            return literal_table(self.spark, _ENTRY_TYPES, [])
        state = self.spark.read.format("statestore").load(f"{self._state_dir}/state")
        return state.select("key.*", "value.*").toDF(*_ENTRY_TYPES)

    def decisions(self) -> DataFrame:
        """Return a deduplication decision per ingested row: row_key, doc_id, keep_id, group_size, kept and digest.

        In each duplicate group, the row with the largest id is marked `kept`, with null ids ranked
        lowest. Ties, including identical rows, are broken by the largest locator. To detect hash
        collisions, every row that shares a digest is compared in full, byte for byte, with the
        retained row's normalized text. Returns no rows if none have been ingested.
        """
        with workspace(
            self.spark, "exact-duplicates", _STATE_STORE_CONF
        ) as persist_result:
            ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
                f"{self._state_dir}/ledger"
            )
            assignments = stage(
                skew_aware_join(ledger, self.entries(), "digest", "inner"), "judged"
            )
            candidates = stage(
                self._with_text(assignments.filter("group_size > 1")), "hits"
            )
            collisions, get_collision_count = observe_row_count(
                _find_hash_collisions(candidates)
            )
            collisions = stage(collisions, "collisions")
            if get_collision_count():
                regrouped = _group_by_text(
                    skew_aware_join(candidates, collisions, "digest", "left_semi")
                )
                assignments = skew_aware_join(
                    assignments, collisions, "digest", "left_anti"
                ).unionByName(regrouped)
            output_columns = (
                "row_key",
                "doc_id",
                "keeper.doc_id AS keep_id",
                "group_size",
            )
            return persist_result(
                project(
                    assignments,
                    *output_columns,
                    kept="locator = keeper.locator",
                    digest="digest",
                )
            )

    def _with_text(self, df: DataFrame) -> DataFrame:
        source_docs = self.spark.read.schema(_CONTENT_SCHEMA).parquet(self._source)
        joined = skew_aware_join(
            df,
            project(source_docs, locator=_LOCATOR_EXPR, text="coalesce(text, '')"),
            "locator",
        )
        missing_error_expr = (
            "raise_error(concat('An ingested document is gone: ', locator))"
        )
        return with_columns(
            joined,
            text=f"IF(text IS NULL, {missing_error_expr}, {_NORMALIZED_TEXT_EXPR})",
        )

    def _source_pattern(self) -> str:
        """Return the source path, turning a single file into a glob because file streams require a folder or a glob."""
        folder, _, name = self._source.rpartition("/")
        return (
            f"{folder or '.'}/{{{name}}}"
            if Folder(self.spark, self._source).is_file()
            else self._source
        )

    def _drain(self, writer: DataStreamWriter, checkpoint: str) -> None:
        writer = writer.option("checkpointLocation", f"{self._state_dir}/{checkpoint}")
        writer.trigger(availableNow=True).start().awaitTermination()


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplication decisions for `source`, using a temporary `DigestRegistry` whose state is then discarded."""
    with workspace(spark, "decisions") as persist_result:
        registry = DigestRegistry(spark, source, staging_path(spark, "registry"))
        registry.ingest()
        return persist_result(registry.decisions())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. See `DigestRegistry.decisions` for which row is kept."""
    spark = docs.sparkSession
    with workspace(spark, "keepers") as persist_result:
        input_path = staging_path(spark, "inbox")
        project(docs, doc_id="bigint(doc_id)", text="string(text)").write.parquet(
            input_path
        )
        keys_to_keep = persist_result(
            find_exact_duplicates(spark, input_path).filter("kept").select("row_key")
        )
    return keep_distinct_documents(docs, keys_to_keep)


def _find_hash_collisions(candidates: DataFrame) -> DataFrame:
    retained = project(
        candidates.filter("locator = keeper.locator"),
        original="locator",
        original_text="text",
    )
    duplicates = project(
        candidates.filter("locator != keeper.locator"),
        "digest",
        "text",
        original="keeper.locator",
    )
    return (
        skew_aware_join(duplicates, retained, "original", "inner")
        .filter("text != original_text")
        .select("digest")
        .distinct()
    )


def _group_by_text(df: DataFrame) -> DataFrame:
    df = df.drop(*_ENTRY_AGGREGATES)
    return skew_aware_join(
        df, aggregate(df, ["text"], **_ENTRY_AGGREGATES), "text"
    ).drop("text")
