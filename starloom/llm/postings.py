"""Find keys shared by multiple owners when most keys occur only once. No Python runs on the executors.

A posting is a row with a `key` (a 64-bit hash) and a `member` (2 * owner ID + a one-bit flag).
Shuffling one row per posting would cost far more than computing its hash, so each posting is packed
into a single integer and shuffled in arrays, one per task and key bucket.
"""

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, project
from starloom.session import configured
from starloom.sources.scratch import stage

# Exploded rows share their source array, rather than copying it, only within one whole-stage codegen stage.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.hugeMethodLimit": "65535",
}
_BUCKETS_PER_TASK = 8
_GROUPS_IN_MEMORY = 2**18


def shared_keys(postings: DataFrame, owners: int, tasks: int) -> DataFrame:
    """Return a staged table of `key` and `members` for keys with multiple owners and both flag values.

    Owner IDs must be less than `owners`. Output keys are rehashed. Keys that differ only in the bits
    reserved for the member may be merged, but a key's members are never split. The caller must
    distribute the postings over `tasks` partitions that fit in memory, and filter out hot keys that
    would overflow a partition.
    """
    member_bits = (2 * owners).bit_length()
    packed = project(
        postings,
        bucket=f"pmod(int(key & {2**31 - 1}), {tasks * _BUCKETS_PER_TASK:d})",
        posting=f"(key & {-(2**member_bits)}L) | member",
    )
    buckets = aggregate(
        packed, ["bucket"], postings="sort_array(collect_list(posting))"
    )
    # An owner often has the same key with both flags, so an adjacent posting matches only if its owner differs.
    min_xor_by_offset = {-1: 2, 1: 2, -2: 0, 2: 0}
    has_matching_neighbour = " OR ".join(
        f"(get(postings, place + {offset}) ^ posting) BETWEEN {min_xor} AND {2**member_bits - 1}"
        for offset, min_xor in min_xor_by_offset.items()
    )
    is_between_equal_keys = f"shiftright(get(postings, place - 1) ^ get(postings, place + 1), {member_bits}) = 0"
    exploded = buckets.selectExpr("*", "posexplode(postings) AS (place, posting)")
    candidates = exploded.filter(f"{has_matching_neighbour} OR {is_between_equal_keys}")
    groups = aggregate(
        project(
            candidates,
            "bucket",
            rest=f"shiftright(posting, {member_bits})",
            member=f"posting & {2**member_bits - 1}",
        ),
        ["bucket", "rest"],
        members="array_distinct(collect_list(member))",
        is_shared="min(member) DIV 2 < max(member) DIV 2 AND min(member & 1) < max(member & 1)",
    )
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _GROUPS_IN_MEMORY
        ),
    }
    with configured(postings.sparkSession, CODEGEN_CONF | settings):
        return stage(
            project(
                groups.filter("is_shared"), "members", key="xxhash64(bucket, rest)"
            ),
            "shared-keys",
        )
