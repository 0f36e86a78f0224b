import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm.gru import PAD_TOKEN, Network, Weights
from starloom.llm.language import (
    _sample_per_language,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents
from tests.support import collect_multiset, collect_by_key, count_shuffled_rows

# Synthetic languages with identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"fwd": ["abc", "def"], "rev": ["cba", "fed"], "mix": ["aec", "dbf"]}


def generate_sentence(language, count, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [*SYLLABLES] * 40
    rows = [
        (seed, generate_sentence(language, 20, seed))
        for seed, language in enumerate(labels)
    ]
    return documents(
        spark,
        [*rows, (None, None), (None, "123"), (None, "unlabelled")],
        lang=[*labels, "x", "y", None],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=60)


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        Weights(
            *(weight.astype(float) for weight in Network.untrained(3, 4, rng).weights)
        )
    )
    sequences = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD_TOKEN, PAD_TOKEN]])
    labels = np.array([2, 0])

    def compute_loss():
        return -np.log(
            network.probabilities(sequences)[labels, :, [0, 1]][sequences != PAD_TOKEN]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(sequences, labels)):
        perturbation = 1e-6 * rng.normal(size=weight.shape)
        weight += perturbation
        loss_plus = compute_loss()
        weight -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weight += perturbation


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [*SYLLABLES] * 50
    docs = documents(
        spark,
        [
            (seed, generate_sentence(language, 4, 1000 + seed))
            for seed, language in enumerate(labels)
        ],
    )
    assert model.languages == ("fwd", "mix", "rev")
    assert collect_by_key(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == dict(enumerate(labels))


def test_all_bytes_of_long_text_contribute_to_score(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_sentence('fwd', 20_000)} {generate_sentence('rev', 60_000).upper()}",
            )
        ],
    )
    language, score = collect_by_key(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )[1]
    assert (language, score) == ("rev", pytest.approx(0.75, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(None, None), (1, ""), (1, ""), (2, "12 ?! 😀")], lang_pred=["old"] * 4
    )
    assert collect_multiset(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0.0): 4
    }
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_drops_mixed_language_and_non_alphabetic_texts(spark, model):
    clean_rows = [
        (None, generate_sentence("fwd", 9)),
        (1, generate_sentence("mix", 9)),
        (1, generate_sentence("mix", 9)),
    ]
    mixed_text = " ".join(generate_sentence(language, 50) for language in SYLLABLES)
    docs = documents(spark, [*clean_rows, (2, mixed_text), (3, "42"), (4, None)])
    filtered = drop_unidentified(docs, model)
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text", "score") == Counter(
        (*row, "unrelated") for row in clean_rows
    )


def test_model_is_independent_of_ids_row_order_and_duplicates(labelled, model):
    retrained = fit_language_model(
        labelled.union(labelled).select("text", "lang").repartition(5), steps=60
    )
    assert all(map(np.array_equal, retrained.network.weights, model.network.weights))


def test_model_without_labels_identifies_nothing_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs = documents(spark, [(1, "words"), (2, "...")], lang=[None, None])
    model = fit_language_model(docs)
    assert collect_multiset(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert collect_multiset(drop_unidentified(docs, model), "doc_id") == {(1,): 1}


def test_sampling_selects_lowest_hashes_per_language_without_full_shuffle(spark):
    df = spark.range(20_000, numPartitions=40).selectExpr(
        "IF(id < 30, 'rare', 'common') AS lang",
        "xxhash64(id) AS draw",
        "string(id) AS text",
    )
    sorted_rows = sorted(map(tuple, df.collect()))
    sampled = _sample_per_language(df, 100)
    assert collect_multiset(sampled, *df.columns) == Counter(
        sorted_rows[:100] + sorted_rows[-30:]
    )
    assert count_shuffled_rows(sampled, "text") < 200
