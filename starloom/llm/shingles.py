"""Build word shingle sets, each sorted by ascending shingle frequency in the corpus.

Each shingle is represented by a 64-bit hash, called a token. A set is identified by `set_id`, the
sum of its tokens, so documents with identical sets are counted and processed only once.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import (
    to_list_array,
    is_duplicated,
    mix64,
    to_flat_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from starloom.llm.documents import ROW_KEY
from starloom.llm.tasks import Columns, map_cogroups, map_groups, map_texts
from starloom.operators.frames import aggregate, observe_metrics, project
from starloom.sources.scratch import stage

POSTINGS_PER_BUCKET = 2_000_000
# A token is popular if it occurs in at least this many sets and at least 1 / `MAX_POPULAR_TOKENS` of all postings.
MIN_POPULAR_SETS = 1_000
MAX_POPULAR_TOKENS = 1_000_000
_MIN_SLICE_FREQUENCY = 4
_WORD_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class ShingleSets:
    """The two staged tables that describe a corpus.

    `documents` has one row per input row: row_key, doc_id, set_id and size. `shared` has one row per
    distinct set that is a near-duplicate candidate: set_id, size, tokens (those shared with other
    sets, rarest first) and n_rare (the number of those tokens that are rare).
    """

    documents: DataFrame
    shared: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, frequent_from: int
) -> ShingleSets:
    """Shingle all texts and count the distinct sets containing each token.

    Sets that share less than `percent` per cent of their tokens with other sets are excluded from
    `shared`. A token is rare if it occurs in fewer than `frequent_from` sets.

    Postings are shuffled as arrays, one per input slice and token bucket. The first pass finds the
    popular tokens, which are then salted across all buckets to avoid skew.
    """
    sc = docs.sparkSession.sparkContext
    texts = project(docs, row_key=ROW_KEY, doc_id="bigint(doc_id)", text="string(text)")
    schema = "row_key string, doc_id long, set_id long, size long, noticed array<struct<token long, sets long>>"
    profiles, observation = observe_metrics(
        map_texts(texts, partial(_profile_documents, width), schema),
        postings="coalesce(sum(size), 0)",
    )
    profiles = stage(profiles, "profiles")
    total_postings = observation.get["postings"]
    n_buckets = max(ceil(total_postings / POSTINGS_PER_BUCKET), sc.defaultParallelism)
    popular_broadcast = sc.broadcast(_find_popular_tokens(profiles, total_postings))

    postings = map_texts(
        texts.select("text"),
        lambda batch: _emit_postings(batch, width, popular_broadcast.value, n_buckets),
        "bucket long, token array<long>, set_id array<long>",
    )
    shared_postings = map_groups(
        postings,
        ["bucket"],
        lambda bucket: _count_shared_tokens(bucket, popular_broadcast.value, n_buckets),
        "bucket long, token array<long>, set_id array<long>, frequency array<long>",
    )
    set_sizes = project(
        profiles.filter("size > 0"),
        "set_id",
        "size",
        bucket=f"pmod(set_id, {n_buckets})",
    ).distinct()
    candidate_sets = map_cogroups(
        shared_postings,
        set_sizes,
        "bucket",
        partial(_assemble_sets, percent, frequent_from),
        "set_id long, size long, n_rare long, tokens array<long>",
    )
    return ShingleSets(profiles.drop("noticed"), stage(candidate_sets, "sets"))


@dataclass(frozen=True)
class _PopularTokens:
    tokens: np.ndarray
    sets: np.ndarray

    def holds(self, tokens: np.ndarray) -> np.ndarray:
        return to_flat_numpy(pc.is_in(tokens, pa.array(self.tokens)))

    def frequency(self, tokens: np.ndarray) -> np.ndarray:
        return self.sets[np.searchsorted(self.tokens, tokens)]


def _find_popular_tokens(profiles: DataFrame, total: int) -> _PopularTokens:
    """Collect the popular tokens. The minimum share of postings limits the result to `MAX_POPULAR_TOKENS`."""
    counts = aggregate(
        profiles.selectExpr("inline(noticed)"), ["token"], sets="sum(sets)"
    )
    min_sets = max(MIN_POPULAR_SETS, ceil(total / MAX_POPULAR_TOKENS))
    table = counts.filter(f"sets >= {min_sets}").toArrow().sort_by("token")
    return _PopularTokens(to_flat_numpy(table["token"]), to_flat_numpy(table["sets"]))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = to_flat_numpy(pc.binary_length(words)) > 0
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_flat_numpy(encoded.dictionary)), np.uint64
    ).view(np.int64)
    return vocab_hashes[to_flat_numpy(encoded.indices)[is_word]], np.diff(
        lengths_to_offsets(is_word)[to_flat_numpy(word_lists.offsets)]
    )


def _shingle_texts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in one flat array, along with the set sizes and set ids."""
    word_hashes, n_words = _hash_words(texts)
    word_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(word_offsets[-1] + width, np.int64)
    padded[concat_ranges(word_offsets[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(word_offsets[-1], np.int64)
    for shift in range(width):
        rolling_hashes *= _WORD_HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.where(n_words > 0, np.diff(word_offsets) - width + 1, 0)
    tokens = mix64(rolling_hashes[concat_ranges(word_offsets[:-1], n_shingles)])
    token_offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(token_offsets.tolist(), token_offsets[1:].tolist()):
        tokens[start:end].sort()
    distinct_indices, _ = find_runs(lengths_to_parent_indices(n_shingles), tokens)
    tokens = tokens[distinct_indices]
    token_offsets = np.searchsorted(distinct_indices, token_offsets)
    return (
        tokens,
        np.diff(token_offsets),
        np.diff(lengths_to_offsets(tokens)[token_offsets]),
    )


def _build_postings(
    tokens: np.ndarray, sizes: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the sets and return their postings as parallel token and set id arrays."""
    _, first_indices = np.unique(set_ids, return_index=True)
    return tokens[
        concat_ranges(lengths_to_offsets(sizes)[first_indices], sizes[first_indices])
    ], np.repeat(set_ids[first_indices], sizes[first_indices])


def _profile_documents(width: int, batch: pa.RecordBatch) -> Columns:
    """Compute each document's set id and size. The first row also holds the slice's frequent token counts."""
    tokens, sizes, set_ids = _shingle_texts(batch["text"], width)
    tokens, set_counts = np.unique(
        _build_postings(tokens, sizes, set_ids)[0], return_counts=True
    )
    is_frequent = set_counts >= _MIN_SLICE_FREQUENCY
    frequent_tokens = pa.StructArray.from_arrays(
        [tokens[is_frequent], set_counts[is_frequent]], ["token", "sets"]
    )
    return {
        "row_key": batch["row_key"],
        "doc_id": batch["doc_id"],
        "set_id": set_ids,
        "size": sizes,
        "noticed": to_list_array(
            frequent_tokens,
            np.where(np.arange(len(batch)) == 0, len(frequent_tokens), 0),
        ),
    }


def _partition_into_buckets(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> Columns:
    """Partition the columns by key, returning one row of arrays per non-empty bucket."""
    bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    bucketed_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[starts]], **bucketed_columns}


def _emit_postings(
    batch: pa.RecordBatch, width: int, popular_tokens: _PopularTokens, n_buckets: int
) -> Columns:
    tokens, set_ids = _build_postings(*_shingle_texts(batch["text"], width))
    return _partition_into_buckets(
        np.where(popular_tokens.holds(tokens), tokens + set_ids, tokens),
        n_buckets,
        token=tokens,
        set_id=set_ids,
    )


def _count_shared_tokens(
    bucket: pa.Table, popular_tokens: _PopularTokens, n_buckets: int
) -> Columns:
    """Return the postings and frequencies of tokens that occur in multiple sets, bucketed by set id."""
    tokens = to_flat_numpy(bucket["token"])
    set_ids = to_flat_numpy(bucket["set_id"])
    indices = np.flatnonzero(is_duplicated(tokens) | popular_tokens.holds(tokens))
    indices = indices[np.lexsort((set_ids[indices], tokens[indices]))]
    indices = indices[find_runs(tokens[indices], set_ids[indices])[0]]
    tokens = tokens[indices]
    set_ids = set_ids[indices]
    _, set_counts = find_runs(tokens)
    frequency = np.repeat(set_counts, set_counts)
    is_popular = popular_tokens.holds(tokens)
    frequency[is_popular] = popular_tokens.frequency(tokens[is_popular])
    is_shared = frequency > 1
    return _partition_into_buckets(
        set_ids[is_shared],
        n_buckets,
        token=tokens[is_shared],
        set_id=set_ids[is_shared],
        frequency=frequency[is_shared],
    )


def _assemble_sets(
    percent: int, frequent_from: int, counted: pa.Table, sizes: pa.Table
) -> Columns:
    sizes = sizes.sort_by("set_id")
    set_ids = to_flat_numpy(sizes["set_id"])
    set_sizes = to_flat_numpy(sizes["size"])
    tokens = to_flat_numpy(counted["token"])
    frequency = to_flat_numpy(counted["frequency"])
    set_indices = np.searchsorted(set_ids, to_flat_numpy(counted["set_id"]))
    n_shared = np.bincount(set_indices, minlength=len(set_sizes))
    n_rare = np.bincount(
        set_indices[frequency < frequent_from], minlength=len(set_sizes)
    )
    is_candidate = 100 * n_shared >= percent * set_sizes
    token_indices = np.flatnonzero(is_candidate[set_indices])
    token_indices = token_indices[
        np.lexsort(
            (
                tokens[token_indices],
                frequency[token_indices],
                set_indices[token_indices],
            )
        )
    ]
    return {
        "set_id": set_ids[is_candidate],
        "size": set_sizes[is_candidate],
        "n_rare": n_rare[is_candidate],
        "tokens": to_list_array(tokens[token_indices], n_shared[is_candidate]),
    }
