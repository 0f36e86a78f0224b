import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from starloom.llm import jaccard, shingles
from starloom.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from starloom.llm.prefixes import PrefixFilter
from tests.llm.corpus import documents, generate_text, replace_words, words
from tests.support import collect_multiset, collect_by_key


def get_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def cluster_brute_force(texts):
    shingle_sets, component_ids = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return {
        doc_id: (len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(component_ids)
    }


@pytest.fixture(scope="module")
def texts():
    base = generate_text(120, 1)
    passage = generate_text(90, 2)
    chain_words = words(400, 3)
    long_text = generate_text(60_000, 4)
    corpus = [replace_words(base, seed % 5, seed) for seed in range(120)]
    corpus += [f"{passage} {generate_text(3 + seed, 100 + seed)}" for seed in range(40)]
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    corpus += [generate_text(seed % 14, seed, vocabulary=2) for seed in range(90)]
    corpus += [
        long_text,
        replace_words(long_text, 500, 5),
        base.upper(),
        base.replace(" ", " \t\n"),
        base.replace(" ", "\xa0"),
    ]
    corpus += [
        "a b c d e f g",
        "A B C D E F G h",
        None,
        "",
        " \n",
        "Short one",
        "short  ONE ",
    ]
    random.Random(0).shuffle(corpus)
    return corpus


def test_groups_match_brute_force_clustering(spark, texts):
    groups = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_by_key(
        groups, "doc_id", "n_shingles", "component_id"
    ) == cluster_brute_force(texts)


def test_splitting_skewed_buckets_frequent_tokens_and_edges_preserves_groups(
    spark, texts, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(shingles, "MIN_POPULAR_SETS", 20)
    monkeypatch.setattr(jaccard, "LINKS_PER_TASK", 200)
    docs = documents(spark, enumerate(texts))
    groups = find_near_duplicate_groups(
        docs, block_tokens=4000, frequent_from=3, combination_size=3
    )
    assert collect_by_key(
        groups, "doc_id", "n_shingles", "component_id"
    ) == cluster_brute_force(texts)


@pytest.mark.parametrize("percent, k", [(75, 2), (75, 3), (30, 2), (100, 2)])
def test_similar_sets_share_signature_indexed_by_smaller_set(percent, k):
    rng = random.Random(percent + k)
    tokens = [rng.getrandbits(63) for _ in range(90)]
    sets = []
    for size in (1, 3, 8, 17, 33, 66):
        base = rng.sample(range(90), size)
        sets += [
            {*rng.sample(base, size - rng.randint(0, size // 5)), rng.randrange(90)}
            for _ in range(25)
        ]
    columns = {
        "size": [len(ranks) for ranks in sets],
        "n_rare": [sum(rank < 4 for rank in ranks) for ranks in sets],
        "tokens": [[tokens[rank] for rank in sorted(ranks)] for ranks in sets],
    }
    signatures = PrefixFilter(percent, k).signatures(pa.table(columns))
    for small, large in combinations(
        sorted(range(len(sets)), key=lambda i: len(sets[i])), 2
    ):
        if 100 * len(sets[small] & sets[large]) >= percent * len(
            sets[small] | sets[large]
        ):
            indexed = signatures.signature[
                (signatures.owner == small) & signatures.indexed
            ]
            probed = signatures.signature[
                (signatures.owner == large) & (signatures.reach >= len(sets[small]))
            ]
            assert set(indexed) & set(probed)


def test_single_shared_frequent_token_produces_no_candidate_pair():
    sets = pa.table(
        {
            "size": [20, 20],
            "n_rare": [0, 0],
            "tokens": [list(range(20)), [0, *range(101, 120)]],
        }
    )
    signatures = PrefixFilter(75, 2).signatures(sets)
    assert max(Counter(signatures.signature.tolist()).values()) == 1


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (generate_text(80, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (7, replace_words(text_a, 1, 0)),
        (9, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        [rows[1], (7, text_b), (None, text_c), (1, None), (2, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
