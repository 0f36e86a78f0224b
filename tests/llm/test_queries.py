"""Tests for the report queries against the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, specification
from tests.support import collect_multiset, collect_by_key


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.exact_duplicate_documents,
            specification.EXACT_DUPLICATE_DOCUMENTS_SQL,
            id="exact",
        ),
        pytest.param(
            queries.near_duplicate_documents,
            specification.NEAR_DUPLICATE_DOCUMENTS_SQL,
            id="near",
        ),
    ],
)
def test_duplicate_queries_match_spec(spark, data, query, sql):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data}/documents.parquet'")
        assert collect_multiset(query(spark, data)) == Counter(conn.sql(sql).fetchall())


def test_language_detection_accuracy_on_held_out_documents(spark, data):
    predictions = collect_by_key(
        queries.document_languages(spark, data), "doc_id", "held_out", "lang_pred"
    )
    held_out = [
        row
        for row in read_rows(data, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert sum(is_held_out for is_held_out, _ in predictions.values()) == len(held_out)
    assert sum(
        predictions[row["doc_id"]] == (True, row["lang"]) for row in held_out
    ) >= 0.98 * len(held_out)


def test_contamination_report_includes_all_verbatim_benchmark_matches(spark, data):
    items = {
        row["item_id"]: row["text"].lower() for row in read_rows(data, "benchmark")
    }
    texts = {row["doc_id"]: row["text"].lower() for row in read_rows(data, "documents")}
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert (
        set()
        < verbatim_matches
        <= set(
            collect_multiset(
                queries.contaminated_documents(spark, data), "doc_id", "item_id"
            )
        )
    )


def test_page_texts_extracts_article_content(spark, data):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: (text := extract_article_text(row["html"]), len(text))
        for row in read_rows(data, "pages")
    }
    assert (
        collect_by_key(queries.page_texts(spark, data), "page_id", "text", "n_chars")
        == expected
    )


def test_shard_report_has_size_and_checksum_for_every_document(spark, data):
    encoded_texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(data, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert (
        collect_by_key(
            queries.document_shards(spark, data), "doc_id", "size", "text_crc32"
        )
        == expected
    )
