"""Stratified sharding that preserves the corpus's source mix. Only DataFrame functions run on the executors."""

from pyspark.sql import DataFrame

from starloom.llm.workspace import workspace
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    project,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.sources.scratch import stage


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a `slot` in that shard, contiguous from 0.

    Each source's rows are shuffled by a hash of `seed` and `key`, and the r-th of its n rows gets
    the fractional rank (r - 1/2) / n. All rows are sorted by that rank and split into equal ranges.
    Shard sizes differ by at most one row, and every shard and every range of slots contains each
    source proportionally. Both rankings are distributed, so a source can be arbitrarily large.

    Null sources form their own stratum. Rows with a null or duplicate key are ordered by content,
    each duplicate row gets its own slot, and rank ties are broken by the shuffled order. Existing
    `shard` and `slot` columns are replaced. Other columns are preserved regardless of value size,
    since only hashes are ranked. Empty input returns no rows, and some shards are empty if there
    are fewer rows than shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed = project(
        rows,
        content="struct(*)",
        digest="unhex(md5(to_json(struct(*))))",
        stratum=f"xxhash64(`{source}`)",
        draw=f"xxhash64({seed:d}, `{key}`)",
    )
    with workspace(rows.sparkSession, "shards") as materialize:
        assignments = materialize(_assign_slots(hashed.drop("content"), n_shards))
    contents = first_per_key(hashed.select("digest", "content"), ["digest"], ["digest"])
    sharded = skew_aware_join(assignments, contents, "digest", "inner")
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *(sharded["content"][name].alias(name) for name in passthrough_cols),
        "shard",
        "slot",
    )


def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    *,
    rows_per_file: int = 100_000,
    **options,
) -> None:
    """Write a new Parquet dataset partitioned as `shard=S/shard_part=P`, each part holding consecutive slots in order."""
    sharded = with_columns(
        assign_shards(rows, n_shards, **options),
        shard_part=f"slot DIV {rows_per_file:d}",
    )
    partition_cols = ["shard", "shard_part"]
    sharded.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    ).write.parquet(path, partitionBy=partition_cols)


def _assign_slots(row_hashes: DataFrame, n_shards: int) -> DataFrame:
    row_hashes, get_row_count = observe_row_count(row_hashes)
    shuffled = add_sequential_id(
        stage(row_hashes, "draws"), ["stratum", "draw", "digest"], "number"
    )
    strata = aggregate(shuffled, ["stratum"], first="min(number)", size="count(*)")
    ranked = project(
        skew_aware_join(shuffled, strata, "stratum"),
        "draw",
        "digest",
        fraction="(number - first + 0.5D) / size",
    )
    interleaved = add_sequential_id(
        stage(ranked, "fractions"), ["fraction", "draw", "digest"], "number"
    )
    total_rows = max(get_row_count(), 1)
    sharded = with_columns(
        interleaved, shard=f"int((number - 1) * {n_shards:d} DIV {total_rows})"
    )
    return project(
        sharded,
        "digest",
        "shard",
        slot=f"number - 1 - (shard * {total_rows}L + {n_shards - 1:d}) DIV {n_shards:d}",
    )
