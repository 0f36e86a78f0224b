import random
from collections import Counter

import pyarrow as pa
import pytest

from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.simhash import HammingIndex, with_simhash
from tests.llm.corpus import documents, generate_text, replace_words
from tests.support import collect_multiset, collect_by_key


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("widest", [1, 11, 37])
def test_simhash_is_bitwise_majority_of_hashes(spark, widest):
    rng = random.Random(widest)
    hashes = [signed(rng.getrandbits(64)) for _ in range(45)]
    sizes = list(range(1, widest + 1, 2))
    columns = {
        "size": sizes,
        "hashes": [hashes] * len(sizes),
        "last_hash": [hashes[size + 2] for size in sizes],
    }
    windows = spark.createDataFrame(pa.table(columns)).selectExpr("*", "3 AS start")
    expected = {
        size: signed(
            sum(
                (2 * sum(value >> bit & 1 for value in hashes[3 : 3 + size]) > size)
                << bit
                for bit in range(64)
            )
        )
        for size in sizes
    }
    assert collect_by_key(with_simhash(windows, widest), "size", "simhash") == expected


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 4), HammingIndex(8, 3)]
)
def test_hamming_index_finds_each_fingerprint_within_radius_exactly_once(spark, index):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 15)) for i in range(3000)
    ]
    queries = {rng.choice(fingerprints) ^ mask for mask in flip_masks}
    indexed = spark.createDataFrame(
        pa.table({"indexed_simhash": map(signed, fingerprints)})
    )
    entries = index.entries(indexed.selectExpr("*", "5 AS size"))
    probes = spark.createDataFrame(
        pa.table({"simhash": map(signed, queries)})
    ).selectExpr("*", "5 AS size")
    pairs = [
        (signed(query), signed(fingerprint), (query ^ fingerprint).bit_count())
        for query in queries
        for fingerprint in fingerprints
    ]
    actual = collect_multiset(
        index.search(probes, entries), "simhash", "indexed_simhash", "distance"
    )
    assert actual == Counter(pair for pair in pairs if pair[2] <= index.radius)


@pytest.mark.parametrize("entries_per_pass", [4_000_000, 40_000])
def test_detects_verbatim_items_at_any_length_and_offset(spark, entries_per_pass):
    items = {
        length: " ".join(f"w{length}x{position}" for position in range(length))
        for length in [*range(1, 50), 300]
    }
    cases = [(length, offset) for length in items for offset in range(10)]
    reformatted_items = {
        length: item.upper().replace(" ", ", ") for length, item in items.items()
    }
    texts = [
        f"{generate_text(offset, length)} {reformatted_items[length]} {generate_text(offset % 3, 0)}"
        for length, offset in cases
    ]
    docs = documents(
        spark, enumerate([*texts, *(generate_text(300, seed) for seed in range(50))])
    )
    matches = find_contamination(
        docs, make_benchmark_df(spark, items.items()), entries_per_pass=entries_per_pass
    )
    expected = {
        doc_id: (length, 1.0, 0, offset)
        for doc_id, (length, offset) in enumerate(cases)
    }
    assert (
        collect_by_key(
            matches, "doc_id", "item_id", "similarity", "distance", "word_start"
        )
        == expected
    )


def test_detects_edited_copies_with_exact_similarity_and_no_false_positives(spark):
    def get_shingles(text):
        return set(zip(*(text.split()[shift:] for shift in range(5))))

    items = [generate_text(20 + item_id, 1000 + item_id) for item_id in range(50)]
    copies = [
        (item_id, replace_words(item, 1 + seed % 3, seed))
        for item_id, item in enumerate(items)
        for seed in range(9)
    ]
    texts = [
        f"{generate_text(30 + doc_id % 9, doc_id)} {copy} {generate_text(20, 0)}"
        for doc_id, (_, copy) in enumerate(copies)
    ]
    similarities = [
        len(get_shingles(items[item_id]) & get_shingles(copy))
        / len(get_shingles(items[item_id]))
        for item_id, copy in copies
    ]
    expected = {
        (doc_id, copies[doc_id][0], round(similarity, 9))
        for doc_id, similarity in enumerate(similarities)
        if similarity >= 0.75
    }
    matches = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    matches = set(collect_multiset(matches, "doc_id", "item_id", "similarity"))
    assert matches <= expected
    assert len(matches) >= 0.97 * len(expected) > 100


def test_detects_all_copies_with_insertions_among_many_short_words(spark):
    def generate_words(count):
        return [
            rng.choice([f"s{rng.randrange(99)}", f"long{rng.randrange(5000)}"])
            for _ in range(count)
        ]

    def get_shingles(words):
        return set(zip(*(words[shift:] for shift in range(5))))

    rng = random.Random(0)
    items = [generate_words(20 + item_id % 40) for item_id in range(120)]
    texts, expected = [], set()
    for item_id, item in enumerate(items):
        for num_inserted in (1, len(item) // 8, len(item) // 4):
            position = rng.randrange(1, len(item))
            copy = item[:position] + generate_words(num_inserted) + item[position:]
            similarity = len(get_shingles(item) & get_shingles(copy)) / len(
                get_shingles(item)
            )
            expected.add((len(texts), item_id, round(similarity, 9)))
            texts.append(
                " ".join(generate_words(rng.randrange(30)) + copy + generate_words(20))
            )
    matches = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    matches = set(collect_multiset(matches, "doc_id", "item_id", "similarity"))
    assert len(matches) == len(texts)
    assert matches == expected


def test_shared_template_does_not_cause_false_positives(spark):
    template = generate_text(50, 1)
    items = [f"{template} {generate_text(6, 100 + item_id)}" for item_id in range(40)]
    docs = documents(spark, [(1, f"{template} {generate_text(6, 2)}"), (2, items[7])])
    assert collect_by_key(
        find_contamination(docs, make_benchmark_df(spark, enumerate(items))),
        "doc_id",
        "item_id",
    ) == {2: 7}


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    item = generate_text(30, 1)
    long_text = generate_text(100_000, 2)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (4, "fine too"),
        (4, "fine too"),
    ]
    docs = documents(
        spark,
        [*clean_rows, (None, item), (4, f"{long_text} {item}"), (5, item), (5, item)],
    )
    decontaminated = drop_contaminated(
        docs,
        make_benchmark_df(
            spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]
        ),
    )
    assert decontaminated.columns == docs.columns
    assert collect_multiset(decontaminated, "doc_id", "text") == Counter(clean_rows)


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "an item")])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, "a text")]), make_benchmark_df(spark, [])
    ).isEmpty()
