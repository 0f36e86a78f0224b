"""Joins from a large table, whose keys may be skewed, to a table with one row per key.

Only the fixed-size Bloom filter gets a broadcast hint. Spark broadcasts any other join side that
it finds to be under the broadcast threshold, and shuffles otherwise.
"""

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.operators.frames import aggregate, project

Key = int | str

# A key filter looks for gaps among this many of its lowest keys, and in an equally sized sample of the rest.
INSPECTED_KEYS = 10_000
NUM_KEY_RANGES = 32

BLOOM_FILTER_WORDS = 2**19

_ALL_PARTITIONS = 2**31 - 1


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join so that adaptive query execution can split a hot key in `rows` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table that was
    just aggregated by the join key would skip its shuffle, leaving the hot key in one task.
    The `coalesce` merges no partitions; it only stops the planner from reusing that partitioning.
    """
    return rows.join(
        table.coalesce(_ALL_PARTITIONS), on if isinstance(on, str) else list(on), how
    )


def distinct_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Return the table's distinct non-null keys."""
    return (
        table.select(*keys)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .distinct()
    )


def build_bloom_filter(
    keys_df: DataFrame, column: str, words: int = BLOOM_FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops, without a shuffle, most rows whose `column` value is not in `keys_df`.

    There are no false negatives, even for null; the column must have the same type on both sides.
    Each key sets two bits in one of `words` integers, so the broadcast stays small regardless of
    the key count. Above ten keys per word, false positives become increasingly common.
    """
    bloom_table, match_condition = _bloom_table_and_condition(keys_df, column, words)
    return lambda table: table.join(bloom_table, match_condition, "left_semi")


def flag_bloom_matches(
    rows: DataFrame, keys_df: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true for rows that pass the Bloom filter (see `build_bloom_filter`), otherwise null."""
    joined = rows.join(
        *_bloom_table_and_condition(keys_df, column, BLOOM_FILTER_WORDS), "left"
    )
    return project(
        joined, *rows.columns, **{flag_column: "IF(sieve_word IS NULL, NULL, true)"}
    )


def build_key_filter(
    keys_df: DataFrame, column: str, sieve_words: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows whose `column` value is in `keys_df`.

    The column must hold integers or strings. Range predicates that exclude the widest gaps between keys
    are pushed down so the scan can skip files and pages. A semi join then does the exact filtering.
    If `sieve_words` is set and there are many keys, a Bloom filter of that size drops most rows before the shuffle.
    """
    keys = distinct_keys(keys_df, column)
    lowest = _inspect(project(keys, key=column), F.col("key"))
    ranges = _compute_key_ranges(project(keys, key=column), lowest)
    predicates = [
        f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
        for low, high in ranges
    ]
    prefilter = (
        build_bloom_filter(keys_df, column, sieve_words)
        if sieve_words and len(lowest) == INSPECTED_KEYS
        else lambda rows: rows
    )
    return lambda table: skew_aware_join(
        prefilter(table.filter(" OR ".join(predicates) or "false")),
        keys,
        column,
        "left_semi",
    )


def join_with_match_flag(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Left join `table` and add `flag_column`: true where the key matched, otherwise null."""
    return skew_aware_join(rows, project(table, "*", **{flag_column: "true"}), key)


def _bloom_table_and_condition(
    keys_df: DataFrame, column: str, words: int
) -> tuple[DataFrame, Column]:
    key_hash = f"xxhash64({column})"
    word_index = f"pmod(shiftright({key_hash}, 12), {words:d})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_table = aggregate(
        project(keys_df, sieve_word=word_index, bits=bitmask),
        ["sieve_word"],
        sieve_bits="bit_or(bits)",
    )
    return F.broadcast(bloom_table), F.expr(
        f"sieve_word = {word_index} AND ({bitmask} & ~sieve_bits) = 0"
    )


def _compute_key_ranges(
    keys: DataFrame, lowest: Sequence[Key]
) -> list[tuple[Key, Key]]:
    """Return at most 2 * `NUM_KEY_RANGES` ranges that cover every `key`, regardless of the key count.

    A batch's few old keys tend to be its `lowest`, so those are split exactly. For the remaining keys, a
    sample only determines the split points; the range bounds are computed from all of them.
    """
    if len(lowest) < INSPECTED_KEYS:
        return _covering_ranges(lowest)
    remaining_keys = keys.filter(f"key > {literal(lowest[-1])}")
    sampled_ranges = _covering_ranges(_inspect(remaining_keys, F.xxhash64("key")))
    split_indicators = [
        f"int(key >= {literal(_split_point(low, high))})"
        for (_, low), (high, _) in pairwise(sampled_ranges)
    ]
    bucketed_keys = project(
        remaining_keys, "key", range_no=" + ".join(split_indicators) or "0"
    )
    bounds = aggregate(
        bucketed_keys, ["range_no"], low="min(key)", high="max(key)"
    ).collect()
    return _covering_ranges(lowest) + [(low, high) for _, low, high in sorted(bounds)]


def _inspect(keys: DataFrame, order: Column) -> list[Key]:
    return sorted(key for (key,) in keys.orderBy(order).limit(INSPECTED_KEYS).collect())


def _split_point(low: Key, high: Key) -> Key:
    """Return a value in (`low`, `high`]: the integer midpoint, or the shortest distinguishing prefix of `high`."""
    return (
        high[: len(commonprefix([low, high])) + 1]
        if isinstance(high, str)
        else (low + high + 1) // 2
    )


def _covering_ranges(keys: Sequence[Key]) -> list[tuple[Key, Key]]:
    """Split sorted keys into ranges at the widest gaps. String gaps are measured on the leading bytes as integers."""
    numeric_keys = [
        (
            int.from_bytes(key.encode()[:32].ljust(32, b"\0"))
            if isinstance(key, str)
            else key
        )
        for key in keys
    ]
    split_indices = sorted(
        nlargest(
            NUM_KEY_RANGES - 1,
            range(1, len(keys)),
            key=lambda i: numeric_keys[i] - numeric_keys[i - 1],
        )
    )
    return [
        (keys[start], keys[end - 1])
        for start, end in pairwise([0, *split_indices, len(keys)])
        if start < end
    ]
