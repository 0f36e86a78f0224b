from collections import Counter

import pyarrow.parquet as pq
import pytest

from starloom.llm.exact_dedup import (
    SHA256_EXPR,
    DigestRegistry,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, generate_text, table
from tests.support import collect_multiset

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("digest", [SHA256_EXPR, "length(coalesce(text, '')) % 2"])
def test_groups_only_identical_normalized_texts_despite_hash_collisions(
    spark, tmp_path, digest
):
    long_text = generate_text(100_000, 1)
    rows = [(1, "Café"), (2, "cAFé"), (3, "CAFÉ"), (4, None), (5, "")]
    rows += [(6, f"{long_text}a"), (7, f"{long_text}b"), (8, f"{long_text}A")]
    rows += [
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "alone"),
        (10, "café "),
    ]
    pq.write_table(table(rows), tmp_path / "documents.parquet", row_group_size=4)
    registry = DigestRegistry(
        spark, str(tmp_path / "documents.parquet"), str(tmp_path / "state"), digest
    )
    registry.ingest()
    assert collect_multiset(registry.decisions(), *DEDUP_RESULT_COLUMNS) == Counter(
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 3, 1, True),
                (4, 5, 2, False),
                (5, 5, 2, True),
            ],
            *[(6, 8, 2, False), (7, 7, 1, True), (8, 8, 2, True), (10, 10, 1, True)],
            *[
                (9, 9, 3, True),
                (9, 9, 3, False),
                (None, 9, 3, False),
                (None, None, 1, True),
            ],
        ]
    )


def test_state_persists_across_restarts_and_files_are_ingested_once(spark, tmp_path):
    def restart_and_ingest():
        registry = DigestRegistry(spark, str(input_dir), str(tmp_path / "state"))
        registry.ingest()
        return registry

    input_dir = tmp_path / "new documents"
    input_dir.mkdir()
    assert restart_and_ingest().decisions().isEmpty()
    pq.write_table(table([(5, "one"), (6, "two")]), input_dir / "first.parquet")
    restart_and_ingest()
    pq.write_table(table([(1, "ONE"), (9, "Two")]), input_dir / "second.parquet")
    restart_and_ingest()
    registry = restart_and_ingest()
    entries = {
        (row.keeper.locator.rpartition("/")[2], row.group_size)
        for row in registry.entries().collect()
    }
    assert entries == {("first.parquet#0", 2), ("second.parquet#1", 2)}
    expected = Counter(
        [(5, 5, 2, True), (1, 5, 2, False), (6, 9, 2, False), (9, 9, 2, True)]
    )
    assert collect_multiset(registry.decisions(), *DEDUP_RESULT_COLUMNS) == expected
    assert "RocksDB" in (tmp_path / "state" / "state" / "offsets" / "0").read_text()


def test_keeps_one_complete_row_per_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (3, None), (None, "")],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        [(2, "A"), (2, "b"), (None, "c"), (3, None)]
    )


def test_empty_input_returns_no_decisions(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert find_exact_duplicates(spark, str(tmp_path / "documents.parquet")).isEmpty()
