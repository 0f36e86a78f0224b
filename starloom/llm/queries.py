"""Queries that run each text operator with its production settings on a directory of Parquet tables.

The tables are documents (doc_id, text, lang, source), benchmark (item_id, text), pages (page_id,
url, html) and conversations (conv_id, turn, role, text). Large operator outputs are summarized as
sizes and digests, which can be used to compare runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.chat import audit_chatml, format_conversations
from starloom.llm.decontamination import find_contamination
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.html_text import extract_main_text
from starloom.llm.jaccard import find_near_duplicate_groups
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.packing import pack_pieces
from starloom.llm.repeats import remove_repeats
from starloom.llm.sharding import assign_shards
from starloom.llm.tokens import token_pieces
from starloom.operators.frames import project
from starloom.session import configure_session

SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Lines that are at least 95% identical count as duplicates.
LINE_CHARS_PER_EDIT = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
# Hold out a third of the documents from language model training. Null IDs are never held out.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read the named Parquet table from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each document and benchmark item it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("row_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, so `grown_shard` (the assignment after adding a shard) is null.
    """
    doc_metadata = project(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        "source",
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    output_cols = (
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )
    return project(assign_shards(doc_metadata, SHARDS), *output_cols)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's training sequence and offset. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        project(pieces, "* EXCEPT (ids)", ids_crc32="crc32(ids)"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return project(extract_main_text(pages), "*", n_chars="bigint(length(text))")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and report the number removed per document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents"), chars_per_edit=LINE_CHARS_PER_EDIT
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}")),
    )
    return project(
        predictions, "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then read back their turns and loss masks for auditing."""
    return audit_chatml(format_conversations(turns))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove repeats of 100 bytes or more and return per-document counts and a digest of the remaining bytes."""
    return project(
        remove_repeats(read_table(spark, data_dir, "documents")),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    dedup_results = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return project(
        dedup_results, "doc_id", "keep_id", "group_size", "kept", text_sha256="digest"
    )
