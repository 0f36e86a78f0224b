import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    find_min_slack_combination,
    pack_pieces,
    plan_bins,
    build_training_sequences,
)
from starloom.llm.tokens import token_pieces
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [
        *"ab1.'é語😀 \n\t\xa0 　\x85\x1c",
        "  ",
        " ",
        "'s",
        "\n\n",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_text(20_000, 1),
        *("".join(rng.choices(fragments, k=size % 60)) for size in range(600)),
    ]
    pieces_by_doc = defaultdict(list)
    for row in sorted(
        token_pieces(
            documents(spark, enumerate(texts)), get_tokenizer_path(name), 16, 2
        ).collect()
    ):
        pieces_by_doc[row.doc_id].append(row)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for i, row in enumerate(pieces_by_doc[doc_id]):
            assert (row.piece, row.start) == (i, start)
            assert row.length == 16 or (i == 0 and 0 < row.length < 16)
            assert (
                np.frombuffer(row.ids, "<u4").tolist()
                == expected_ids[start : start + row.length]
            )
            start += row.length
        assert start == len(expected_ids)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_min_slack_combination_is_optimal(lengths):
    selected = find_min_slack_combination(Counter(lengths), 30)
    subset_sums = (
        sum(subset)
        for count in range(len(lengths))
        for subset in combinations(lengths, count + 1)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= 30
    )


def test_bin_plan_beats_best_fit_decreasing_and_does_not_grow_with_corpus_size():
    assert list(
        plan_bins({5: 10**12, 4: 2 * 10**12, 3: 10**12, 2: 2 * 10**12}, 10)
    ) == [
        ({5: 2}, 5 * 10**11),
        ({4: 2, 2: 1}, 10**12),
        ({3: 2, 2: 2}, 5 * 10**11),
    ]
    # Best-fit decreasing starts with 5 + 4 and uses three bins; the optimum is two.
    assert list(plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_bin_plan_assigns_each_piece_once_within_capacity(histogram):
    assigned = Counter()
    for combination, n_bins in plan_bins(histogram, 40):
        assert 0 < sum(combination.elements()) <= 40
        assigned.update(
            {length: count * n_bins for length, count in combination.items()}
        )
    assert assigned == Counter(histogram)


def test_bin_plan_prefers_fewer_bins_over_full_bins():
    # The only exact fit is 58 + 21 + 21. Choosing it leaves one 58 and six 39s, which need four more bins.
    assert plan_bins({58: 2, 39: 6, 21: 2}, 100) == [
        ({58: 1, 39: 1}, 2),
        ({39: 2, 21: 1}, 2),
    ]


def test_packing_is_contiguous_and_near_optimal(spark):
    rng = random.Random(0)
    lengths = [min(256, 1 + int(rng.expovariate(1 / 90))) for _ in range(4000)]
    conflicting_columns = dict.fromkeys(
        ("number", "run", "runs", "draw", "piece", "offset"), [None, "x"] * 2000
    )
    packed_df = pack_pieces(
        spark.createDataFrame(
            pa.table({"length": lengths, **conflicting_columns})
        ).repartition(5),
        256,
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert collect_multiset(packed_df, "length", "run") == Counter(
        zip(lengths, conflicting_columns["run"])
    )
    assert max(sequence_lengths.values()) == 256
    assert len(sequence_lengths) <= 1.003 * sum(lengths) / 256


def test_training_sequences_round_trip_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        *((seed, generate_text(3, seed)) for seed in range(3, 30)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual = Counter()
    pieces_df = token_pieces(documents(spark, rows), get_tokenizer_path(), 64, 2)
    for row in build_training_sequences(pack_pieces(pieces_df, 64)).collect():
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(row.input_ids, row.offsets[1:]), strict=True
        ):
            actual[doc_id, tokenizer.decode(token_ids[:-1].tolist())] += 1
    assert actual == Counter((doc_id, text or "") for doc_id, text in rows)


def test_pack_pieces_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        token_pieces(documents(spark, []), get_tokenizer_path(), 8, 2), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame(pa.table({"length": [None, 0, 8, 9]})), 8)
