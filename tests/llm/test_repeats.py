import os
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.repeats import remove_repeats, find_repeat_groups
from starloom.llm.suffix_array import NO_BYTE, find_maximal_repeats, sort_suffixes
from tests.llm.corpus import documents, generate_text, replace_words
from tests.support import collect_multiset


def find_repeats_brute_force(texts, window_size):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        repeat_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                repeat_mask[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        spans = [
            list(span)
            for is_repeat, span in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        deduped_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (len(data), [(span[0], span[-1] + 1) for span in spans], deduped_bytes)
        )
    return results


def collect_sorted(df):
    return [
        (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in sorted(df.collect())
    ]


@pytest.mark.parametrize("segments_per_key", [5000, 2])
def test_remove_repeats_matches_brute_force(spark, segments_per_key):
    base_text = generate_text(150, 1)
    phrase = generate_text(7, 2)
    long_text = generate_text(40_000, 3)
    texts = [replace_words(base_text, seed % 6, seed) for seed in range(30)]
    texts += [
        f"{generate_text(20, 100 + seed)} {phrase} {generate_text(20, 200 + seed)}"
        for seed in range(20)
    ]
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 1000,
        "ab" * 400,
        "\0" * 130,
        "é" * 70 + "è",
        "é" * 70 + "ê",
    ]
    texts += [
        long_text,
        long_text[1000:90_000] + long_text[:150],
        "q" * 60,
        "q" * 60,
        base_text[:50],
        base_text[50:],
    ]
    result_df = remove_repeats(
        documents(spark, enumerate(texts)), segments_per_key=segments_per_key
    )
    assert collect_sorted(result_df) == find_repeats_brute_force(texts, 100)


def test_removes_short_repeats_with_small_alphabet(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    assert collect_sorted(
        remove_repeats(documents(spark, enumerate(texts)), 11)
    ) == find_repeats_brute_force(texts, 11)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(30, 1)
    result_df = remove_repeats(documents(spark, [(None, text), (5, text), (5, text)]))
    assert collect_multiset(result_df.selectExpr("doc_id", "string(kept)")) == Counter(
        [(None, ""), (5, text), (5, text)]
    )


def test_groups_all_occurrences_of_a_shared_passage(spark):
    passage = generate_text(80, 1)
    n_bytes = len(passage.encode())
    docs_df = documents(
        spark,
        [
            (1, f"AA{passage}1"),
            (2, generate_text(50, 2)),
            (3, f"B{passage}2{passage}"),
            (4, passage),
        ],
    )
    groups_df = find_repeat_groups(docs_df)
    assert len(collect_multiset(groups_df, "group_id")) == 1
    occurrences = [(1, 2, True), (3, 1, False), (3, n_bytes + 2, False), (4, 0, False)]
    expected = Counter((n_bytes, 4, *occurrence) for occurrence in occurrences)
    assert (
        collect_multiset(
            groups_df, "length", "occurrences", "doc_id", "start", "is_first"
        )
        == expected
    )


def test_repeat_group_is_not_split_by_more_frequent_substrings(spark):
    text_a, text_b = (
        "".join(random.Random(seed).choices("abcdefgh ", k=1000)) for seed in (1, 2)
    )
    texts = [
        f"A{text_a}A",
        f"B{text_a}B",
        f"C{text_a[300:700]}C",
        text_b,
        text_b,
        f"D{text_b[:600]}D",
        f"E{text_b[400:]}E",
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, enumerate(texts))).collect():
        groups[row.group_id, row.length, row.occurrences].add((row.doc_id, row.start))
    assert sorted(
        (length, count, sorted(positions))
        for (_, length, count), positions in groups.items()
    ) == [
        (200, 4, [(3, 400), (4, 400), (5, 401), (6, 1)]),
        (400, 3, [(0, 301), (1, 301), (2, 1)]),
        (600, 3, [(3, 0), (4, 0), (5, 1)]),
        (600, 3, [(3, 400), (4, 400), (6, 1)]),
        (1000, 2, [(0, 1), (1, 1)]),
        (1000, 2, [(3, 0), (4, 0)]),
    ]


@given(st.text("ab\0", min_size=1, max_size=30).map(str.encode))
def test_lcp_interval_scan_finds_exactly_the_maximal_repeats(text):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = sort_suffixes(data, starts, len(text) - starts)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]

    offsets_by_substring = defaultdict(set)
    for start in range(len(text)):
        for end in range(start + 2, len(text) + 1):
            offsets_by_substring[text[start:end]].add(start)
    expected = {
        (len(repeat), frozenset(offsets))
        for repeat, offsets in offsets_by_substring.items()
        if len({text[:start][-1:] for start in offsets}) > 1
        and len({text[start + len(repeat) :][:1] for start in offsets}) > 1
    }
    intervals = find_maximal_repeats(
        lcp, np.where(suffix_array > 0, data[suffix_array - 1].astype(int), NO_BYTE), 2
    )
    assert {
        (length, frozenset(suffix_array[first : first + count]))
        for first, count, length in intervals
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
