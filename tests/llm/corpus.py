"""Helpers for building small test corpora. All text is generated from random syllables."""

import random

import pyarrow as pa

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "key",
    "size",
    "start",
    "words",
    "doc",
    "digest",
    "score",
    "rest",
    "line",
    "a.b",
)


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pé", "ra", "so", "ti", "vü", "ze"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def table(rows, **columns) -> pa.Table:
    """Build an Arrow table from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` and any extra `columns`."""
    rows = list(rows)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["unrelated"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )


def documents(spark, rows, **columns):
    return spark.createDataFrame(table(rows, **columns)).repartition(3)
