from collections import Counter

import pyarrow.parquet as pq
import pytest

from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset, collect_by_key

SOURCE_ROW_COUNTS = {"hot": 700, "middle": 203, None: 97, "rare": 3}


@pytest.fixture(scope="module")
def mixture(spark):
    sources = list(Counter(SOURCE_ROW_COUNTS).elements())
    return documents(
        spark, [(doc_id, "text") for doc_id in range(len(sources))], source=sources
    )


def test_shards_are_balanced_and_stratified_by_source(mixture):
    rows = assign_shards(mixture, 8).collect()
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (125, 126)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for source, total in SOURCE_ROW_COUNTS.items():
            assert abs(sum(row.source == source for row in shard_rows) - total / 8) < 2
            assert (
                abs(
                    sum(row.source == source for row in shard_rows if row.slot < 50)
                    - 50 * total / len(rows)
                )
                < 2
            )


def test_assignment_depends_on_seed_but_not_partitioning(mixture):
    def collect_assignments(df, seed):
        return collect_by_key(
            assign_shards(df, 8, seed=seed), "doc_id", "shard", "slot"
        )

    assert (
        collect_assignments(mixture, 1)
        == collect_assignments(mixture.repartition(7), 1)
        != collect_assignments(mixture, 2)
    )


def test_handles_nulls_duplicate_rows_long_texts_and_column_name_conflicts(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, "same"),
        (1, "same"),
        (2, generate_text(100_000, 1)),
    ]
    docs_df = documents(
        spark,
        rows,
        source=[None, "a", "a", "a", "b"],
        shard=["old"] * 5,
        slot=["old"] * 5,
    )
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.columns == docs_df.columns
    assert collect_multiset(sharded_df, "doc_id", "text", "slot") == Counter(
        (*row, 0) for row in rows
    )
    assert len(collect_multiset(sharded_df, "shard")) == 5
    assert assign_shards(docs_df.limit(0), 8).isEmpty()


def test_shards_are_written_in_slot_order(mixture, tmp_path):
    write_shards(mixture, str(tmp_path / "shards"), 2, rows_per_file=300)
    files = sorted((tmp_path / "shards" / "shard=1").rglob("*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(300)),
        list(range(300, 501)),
    ]
