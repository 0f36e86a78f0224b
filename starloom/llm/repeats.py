"""Find long repeated byte strings in a corpus using a suffix array partitioned across the cluster.

Texts are split into segments, keyed so that identical windows are co-located (see `segments`).
Segments whose key occurs once contain no repeat and are filtered out. Identical segments are counted
and deduplicated, so a passage with a billion copies costs the same downstream as one with two. Each
task then sorts its segments' suffixes and scans the interval tree for maximal repeats (see `suffix_array`).

Texts are read in full as UTF-8 bytes, and null is treated as empty. Documents are ordered by `doc_id`,
nulls last, with a hash breaking ties between different texts. Duplicate rows count as one document.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    byte_view,
    is_duplicated,
    mix64,
    to_flat_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from starloom.llm.documents import DOCUMENT_ORDER
from starloom.llm.segments import split_into_segments, substring_hashes
from starloom.llm.suffix_array import NO_BYTE, find_maximal_repeats, sort_suffixes
from starloom.llm.tasks import Columns, map_sorted_groups, map_texts
from starloom.llm.workspace import workspace
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    project,
    union_all,
)
from starloom.operators.joins import skew_aware_join
from starloom.sources.scratch import stage

ANCHOR_BYTES = 32
# Hashing makes several passes over each slice, so slices should fit in the CPU cache.
_SLICE_BYTES = 48 << 10
_MEMBERS_PER_BATCH = 500_000
_DOCUMENT_KEYS = list(DOCUMENT_ORDER)
_CHUNK_KEYS = [*_DOCUMENT_KEYS, "origin"]
_SEGMENT_KEYS = ["key", "digest"]
_POSITION_EXPR = "struct(doc, variant, start)"
_SEGMENT_SCHEMA = "key long, digest long, doc long, variant long, start int, length int"


class _RepeatOccurrences(NamedTuple):
    """Maximal repeat occurrences as parallel arrays, located by segment index (`owner`) and offset (`shift`)."""

    owner: np.ndarray
    shift: np.ndarray
    length: np.ndarray
    group_id: np.ndarray
    is_first: np.ndarray


def remove_repeats(
    docs: DataFrame, min_length: int = 100, *, segments_per_key: int = 5_000
) -> DataFrame:
    """Remove repeated substrings from documents.

    Returns one row per input row: doc_id, n_bytes, the removed `spans` (start, end) and the `kept` bytes.

    A byte is removed if it is part of a substring of `min_length` bytes that also starts at an earlier
    position, in the same or an earlier document. Occurrences are matched against the original input
    and may overlap, but never cross documents. Spans are merged and sorted, and may end mid-character.

    Duplicate rows each get their document's result, and empty input returns no rows. Hot keys with
    more than `segments_per_key` distinct segments are split, which doesn't change the result.
    """
    texts = _select_binary_texts(docs)
    with workspace(docs.sparkSession, "repeated-spans") as materialize:
        occurrences, distinct = _find_candidate_segments(
            texts, min_length, segments_per_key
        )
        spans = materialize(
            _collect_removed_spans(
                _find_duplicate_ranges(occurrences, distinct, min_length)
            )
        )
    with_spans = with_columns(
        skew_aware_join(texts, spans, _DOCUMENT_KEYS), spans="coalesce(spans, array())"
    )
    kept_parts_expr = (
        "zip_with(concat(array(0), spans.end), concat(spans.start, array(length(text))),"
        " (start, end) -> string(substring(text, start + 1, end - start)))"
    )
    return project(
        with_spans,
        "doc_id",
        "spans",
        n_bytes="bigint(length(text))",
        kept=f"binary(array_join({kept_parts_expr}, ''))",
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, *, segments_per_key: int = 5_000
) -> DataFrame:
    """Return one row per repeat occurrence: group_id, length, occurrences, doc_id, start and is_first.

    A group is a maximal repeat: a string of at least `min_length` bytes that would lose an occurrence
    if extended on either side. A passage shared by several documents is one group, and a substring
    of it that occurs more often is another. A periodic run has a group for every number of periods,
    so its row count is quadratic in its length.
    """
    texts = _select_binary_texts(docs)
    with workspace(docs.sparkSession, "repeat-groups") as materialize:
        occurrences, distinct = _find_candidate_segments(
            texts, min_length, segments_per_key
        )
        schema = "key long, digest long, shift int, length int"
        members = map_sorted_groups(
            distinct, "key", partial(_emit_occurrences, min_length), schema
        )
        matches = with_columns(
            skew_aware_join(
                occurrences.drop("length"), members, _SEGMENT_KEYS, "inner"
            ),
            start="start + shift",
        )
        ranges = stage(
            aggregate(matches, [*_DOCUMENT_KEYS, "start"], end="max(start + length)"),
            "pieces",
        )
        positions = stage(
            _find_maximal_prefix_repeats(
                _find_candidate_suffixes(ranges, texts, min_length), min_length
            ),
            "places",
        )
        groups = aggregate(
            positions,
            ["group_id"],
            occurrences="count(*)",
            first=f"min({_POSITION_EXPR})",
        )
        output_cols = (
            "group_id",
            "length",
            "occurrences",
            f"nullif(doc, {2**63 - 1}) AS doc_id",
            "start",
        )
        return materialize(
            project(
                skew_aware_join(positions, groups, "group_id", "inner"),
                *output_cols,
                is_first=f"{_POSITION_EXPR} = first",
            )
        )


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return project(docs, "doc_id", **DOCUMENT_ORDER, text="binary(coalesce(text, ''))")


def _find_candidate_segments(
    texts: DataFrame, min_length: int, segments_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of segments that may contain a repeat, and each one's first occurrence with its bytes."""
    if min_length < 1:
        raise ValueError("A repeat has at least one byte")
    full_texts = project(texts, *_DOCUMENT_KEYS, "text", origin="0")
    occurrences = _find_repeated_segments(
        full_texts, min_length, min(ANCHOR_BYTES, (min_length + 1) // 2)
    )
    distinct = _deduplicate_segments(occurrences)
    hot_keys, get_hot_key_count = observe_row_count(
        aggregate(distinct, ["key"], size="count(*)").filter(
            f"size > {segments_per_key:d}"
        )
    )
    hot_keys = stage(hot_keys, "crowded-keys")
    if not get_hot_key_count():
        return occurrences, _with_bytes(distinct, full_texts)

    # Hot keys come from common phrases in many contexts. Rekeying by full window leaves one distinct segment per key.
    distinct = stage(_with_bytes(distinct, full_texts), "spelled")
    hot_segments = skew_aware_join(distinct, hot_keys, "key", "left_semi").select(
        *_SEGMENT_KEYS, "text"
    )
    chunks = skew_aware_join(
        skew_aware_join(occurrences, hot_keys, "key", "left_semi"),
        hot_segments,
        _SEGMENT_KEYS,
        "inner",
    )
    chunks = stage(
        project(chunks, *_DOCUMENT_KEYS, "text", origin="start"), "stretches"
    )
    windows = _find_repeated_segments(chunks, min_length, min_length)
    return (
        skew_aware_join(occurrences, hot_keys, "key", "left_anti").unionByName(windows),
        skew_aware_join(distinct, hot_keys, "key", "left_anti").unionByName(
            _with_bytes(_deduplicate_segments(windows), chunks)
        ),
    )


def _find_repeated_segments(
    chunks: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return segments whose key occurs more than once. Hashing twice is cheaper than storing every segment.

    Each chunk is a `text` that starts at byte offset `origin` in its document.
    """

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        batch_segments = split_into_segments(
            *byte_view(batch["text"]), window_size, anchor_size
        )
        chunk_keys = {
            name: to_flat_numpy(batch[name])[batch_segments.owner]
            for name in _CHUNK_KEYS
        }
        return (
            batch_segments._asdict()
            | chunk_keys
            | {"start": chunk_keys["origin"] + batch_segments.start}
        )

    keys = map_texts(
        chunks, segment_batch, "key long, is_periodic boolean", _SLICE_BYTES
    )
    repeated_keys = aggregate(keys, ["key"], size="sum(IF(is_periodic, 2, 1))").filter(
        "size > 1"
    )
    segments = map_texts(
        chunks, segment_batch, f"{_SEGMENT_SCHEMA}, origin int", _SLICE_BYTES
    )
    return stage(
        skew_aware_join(segments, repeated_keys, "key", "left_semi"), "occurrences"
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    first_position_expr = "min(struct(doc, variant, start, origin))"
    first_occurrences = aggregate(
        occurrences,
        [*_SEGMENT_KEYS, "length"],
        first=first_position_expr,
        is_copied="count(*) > 1",
    )
    return stage(
        first_occurrences.select(*_SEGMENT_KEYS, "length", "is_copied", "first.*"),
        "segments",
    )


def _with_bytes(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    fields = ", ".join(name for name in segments.columns if name not in _CHUNK_KEYS)
    segments_by_chunk = aggregate(
        segments, _CHUNK_KEYS, wanted=f"collect_list(struct({fields}))"
    )
    joined = first_per_key(chunks, _CHUNK_KEYS, _DOCUMENT_KEYS).join(
        segments_by_chunk, _CHUNK_KEYS
    )
    segment_with_text_expr = "struct(one AS segment, substring(text, one.start - origin + 1, one.length) AS text)"
    exploded = joined.selectExpr(
        *_DOCUMENT_KEYS, f"inline(transform(wanted, one -> {segment_with_text_expr}))"
    )
    return exploded.select(*_DOCUMENT_KEYS, "segment.*", "text")


def _find_repeats(
    segments: pa.RecordBatch, min_length: int
) -> Iterator[_RepeatOccurrences]:
    """Yield all occurrences of every maximal repeat in the segments, in batches of complete groups."""
    data, offsets = byte_view(segments["text"])
    sizes = np.diff(offsets)
    digests = to_flat_numpy(segments["digest"])
    # Number suffixes in corpus order, then append one full-length suffix per duplicated segment to represent its copies.
    corpus_order = np.lexsort(
        [to_flat_numpy(segments[name]) for name in ("start", *reversed(_DOCUMENT_KEYS))]
    )
    n_windows = sizes[corpus_order] - min_length + 1
    duplicate_idx = np.flatnonzero(to_flat_numpy(segments["is_copied"]))
    owner = np.concatenate((np.repeat(corpus_order, n_windows), duplicate_idx))
    shift = np.concatenate((concat_ranges(0, n_windows), np.zeros_like(duplicate_idx)))
    position = offsets[owner] + shift

    # Prefilter before sorting: a suffix with a unique prefix can't belong to any LCP interval.
    suffixes = np.flatnonzero(
        is_duplicated(substring_hashes(data, min(min_length, 64))[position])
    )
    order, lcp = sort_suffixes(
        data, position[suffixes], (sizes[owner] - shift)[suffixes]
    )
    suffixes = suffixes[order]
    preceding_bytes = np.where(
        shift[suffixes] > 0, data[position[suffixes] - 1].astype(np.int16), NO_BYTE
    )
    intervals = find_maximal_repeats(lcp, preceding_bytes, min_length)

    for first_interval, n_intervals in zip(
        *find_runs(np.cumsum(intervals[:, 1]) // _MEMBERS_PER_BATCH)
    ):
        first_rank, count, length = intervals[
            first_interval : first_interval + n_intervals
        ].T
        member = suffixes[concat_ranges(first_rank, count)]
        group = lengths_to_parent_indices(count)
        earliest = np.minimum.reduceat(member, lengths_to_offsets(count)[:-1])
        group_id = mix64(mix64(digests[owner[earliest]] + shift[earliest]) + length)
        is_real_suffix = member < len(owner) - len(duplicate_idx)
        member = member[is_real_suffix]
        group = group[is_real_suffix]
        yield _RepeatOccurrences(
            owner[member],
            shift[member],
            length[group],
            group_id[group],
            member == earliest[group],
        )


def _emit_occurrences(min_length: int, segments: pa.RecordBatch) -> Iterator[Columns]:
    for occurrences in _find_repeats(segments, min_length):
        yield occurrences._asdict() | {
            name: segments[name].take(occurrences.owner) for name in _SEGMENT_KEYS
        }


def _emit_duplicate_ranges(
    min_length: int, segments: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield fully repeated segments, then the byte ranges covered by each repeat's later occurrences."""
    columns = {
        name: to_flat_numpy(segments[name])
        for name in (*_SEGMENT_KEYS, *_DOCUMENT_KEYS, "start", "length")
    }
    offsets = lengths_to_offsets(columns["length"])
    ends = np.zeros(offsets[-1], np.int64)
    is_full_repeat = np.zeros(len(segments), bool)
    for owner, shift, length, _, is_first in _find_repeats(segments, min_length):
        duplicate_starts = (offsets[owner] + shift)[~is_first]
        np.maximum.at(ends, duplicate_starts, duplicate_starts + length[~is_first])
        is_full_repeat[owner[length == columns["length"][owner]]] = True
    yield {name: values[is_full_repeat] for name, values in columns.items()} | {
        "is_whole": is_full_repeat[is_full_repeat]
    }

    starts = np.flatnonzero(ends)
    running_max_end = np.concatenate(([0], np.maximum.accumulate(ends[starts])))
    first, count = find_runs(np.cumsum(starts >= running_max_end[:-1]))
    owner = np.searchsorted(offsets, starts[first], "right") - 1
    yield {name: values[owner] for name, values in columns.items()} | {
        "start": columns["start"][owner] + starts[first] - offsets[owner],
        "length": running_max_end[first + count] - starts[first],
        "is_whole": np.zeros(len(first), bool),
    }


def _find_duplicate_ranges(
    occurrences: DataFrame, distinct: DataFrame, min_length: int
) -> DataFrame:
    """Return byte ranges covering every occurrence except the first in each group.

    A later copy of a segment needs only one range, since the full-segment repeat covers all others.
    """
    schema = f"{_SEGMENT_SCHEMA}, is_whole boolean"
    ranges = stage(
        map_sorted_groups(
            distinct, "key", partial(_emit_duplicate_ranges, min_length), schema
        ),
        "covered",
    )
    originals = project(
        ranges.filter("is_whole"), *_SEGMENT_KEYS, original=_POSITION_EXPR
    )
    copies = skew_aware_join(occurrences, originals, _SEGMENT_KEYS, "inner").filter(
        f"{_POSITION_EXPR} != original"
    )
    duplicate_ranges = union_all([ranges.filter("NOT is_whole"), copies])
    return project(duplicate_ranges, *_DOCUMENT_KEYS, "start", end="start + length")


def _merge_ranges(ranges: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges, keeping the first row of each run with the merged `end`."""
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY start"
    with_max_ends = with_columns(
        ranges,
        reached=f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        last=f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    run_starts = with_max_ends.filter("reached IS NULL OR start > reached")
    return with_columns(
        run_starts, end=f"coalesce(lead(reached) OVER ({window_spec}), last)"
    ).drop("reached", "last")


def _collect_removed_spans(ranges: DataFrame) -> DataFrame:
    return aggregate(
        _merge_ranges(ranges, _DOCUMENT_KEYS),
        _DOCUMENT_KEYS,
        spans="sort_array(collect_list(struct(start, end)))",
    )


def _find_candidate_suffixes(
    ranges: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Return the `text` from each possible start of a maximal repeat to the end of its repeated span.

    A position qualifies if it starts one of `ranges` and its first window isn't always preceded by the same byte.
    """
    full_texts = project(texts, *_DOCUMENT_KEYS, "text", origin="0")
    with_preceding_byte = {
        "start": "greatest(start - 1, 0)",
        "length": f"{min_length:d} + least(start, 1)",
    }
    prefixes = project(
        _with_bytes(
            project(
                ranges,
                *_DOCUMENT_KEYS,
                origin="0",
                opening="start",
                **with_preceding_byte,
            ),
            full_texts,
        ),
        *_DOCUMENT_KEYS,
        start="opening",
        key=f"xxhash64(substring(text, -{min_length:d}))",
        before=f"IF(opening = 0, {NO_BYTE}, int(conv(hex(substring(text, 1, 1)), 16, 10)))",
    )
    prefixes = stage(prefixes, "heads")
    keys = aggregate(
        prefixes,
        ["key"],
        is_diverse=f"min(before) < max(before) OR min(before) = {NO_BYTE}",
    )
    candidates = skew_aware_join(
        skew_aware_join(prefixes, keys.filter("is_diverse"), "key", "left_semi"),
        _collect_removed_spans(ranges),
        _DOCUMENT_KEYS,
        "inner",
    )
    candidates = with_columns(
        candidates,
        origin="0",
        length="filter(spans, span -> span.end > start)[0].end - start",
    )
    return stage(
        with_columns(
            _with_bytes(candidates.drop("spans"), full_texts),
            digest="xxhash64(before, text)",
        ),
        "suffixes",
    )


def _find_maximal_prefix_repeats(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the group_id, length and position of every maximal repeat that is a prefix of a suffix.

    Identical suffixes are deduplicated before sorting.
    """
    distinct = aggregate(
        suffixes,
        [*_SEGMENT_KEYS, "before"],
        text="first(text)",
        is_copied="count(*) > 1",
    )
    schema = "key long, digest long, length int, group_id long"
    members = map_sorted_groups(
        distinct, "key", partial(_emit_repeated_prefixes, min_length), schema
    )
    return skew_aware_join(
        suffixes.select(*_SEGMENT_KEYS, *_DOCUMENT_KEYS, "start"),
        members,
        _SEGMENT_KEYS,
        "inner",
    ).drop(*_SEGMENT_KEYS)


def _emit_repeated_prefixes(
    min_length: int, suffixes: pa.RecordBatch
) -> Iterator[Columns]:
    texts = suffixes["text"].to_pylist()
    duplicate_idx = np.flatnonzero(to_flat_numpy(suffixes["is_copied"]))
    order = np.array(
        sorted([*range(len(texts)), *duplicate_idx], key=texts.__getitem__)
    )
    lcp = np.array(
        [0, *(len(commonprefix([texts[i], texts[j]])) for i, j in pairwise(order))]
    )
    for first_rank, count, length in find_maximal_repeats(
        lcp, to_flat_numpy(suffixes["before"])[order], min_length
    ):
        members = np.unique(order[first_rank : first_rank + count])
        group_id = int.from_bytes(
            blake2b(texts[members[0]][:length], digest_size=8).digest(), signed=True
        )
        group_cols = {
            "length": np.full(len(members), length),
            "group_id": np.full(len(members), group_id),
        }
        yield group_cols | {
            name: suffixes[name].take(members) for name in _SEGMENT_KEYS
        }
