"""Language identification using a byte-level recurrent network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import literal
from starloom.llm import gru
from starloom.llm.arrays import (
    byte_view,
    to_flat_numpy,
    lengths_to_parent_indices,
    concat_ranges,
)
from starloom.llm.tasks import make_column_udf
from starloom.llm.workspace import workspace
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import top_k
from starloom.sources.scratch import stage

UNDETERMINED = "und"
# Texts are split into fixed-size chunks so that the network can process them in batches.
CHUNK_BYTES = 96
_CHUNKS_PER_BATCH = 1024
_HAS_LETTER = "coalesce(text RLIKE {}, false)".format(literal(r"\p{L}"))


@dataclass(frozen=True)
class LanguageModel:
    """The language labels seen in training and their classifier, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable language and its probability, averaged over all bytes."""
        data, offsets = byte_view(texts)
        byte_lengths = np.diff(offsets)
        chunk_counts = (
            -(-byte_lengths // CHUNK_BYTES)
            if self.network
            else np.zeros_like(byte_lengths)
        )
        text_indices = lengths_to_parent_indices(chunk_counts)
        starts = offsets[text_indices] + concat_ranges(0, chunk_counts) * CHUNK_BYTES
        probability_sums = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            probabilities = self.network.probabilities(
                _build_padded_chunks(
                    data, starts[batch], offsets[text_indices[batch] + 1]
                )
            )
            np.add.at(
                probability_sums[:, 1:],
                text_indices[batch],
                probabilities.sum(axis=1).T,
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probability_sums.argmax(axis=1)
        )
        scores = np.round(probability_sums.max(axis=1) / np.maximum(byte_lengths, 1), 4)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def fit_language_model(
    labelled: DataFrame,
    *,
    rows_per_language: int = 1_000,
    max_rows: int = 100_000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of the rows with a non-null `lang` and at least one letter in `text`.

    Texts are sampled by hash, up to `rows_per_language` per language and `max_rows` in total, and each
    contributes one chunk at a pseudorandom offset. The model therefore depends only on the texts and labels,
    not on row order, ids or partitioning. If no rows qualify, the model has no languages.
    """
    eligible = project(
        labelled.filter(f"lang IS NOT NULL AND {_HAS_LETTER}"),
        "text",
        lang="string(lang)",
        draw=f"xxhash64({seed:d}, text)",
    )
    start_expr = f"int(pmod(draw, greatest(length(text) - {CHUNK_BYTES // 2}, 1))) + 1"
    excerpts = with_columns(
        eligible, text=f"lower(substring(text, {start_expr}, {CHUNK_BYTES}))"
    ).distinct()
    with workspace(labelled.sparkSession, "language-sample"):
        ranked = _sample_per_language(stage(excerpts, "excerpts"), rows_per_language)
        sample = (
            ranked.orderBy("place", "lang").limit(max_rows).toArrow().combine_chunks()
        )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(to_flat_numpy(sample["lang"]), return_inverse=True)
    data, offsets = byte_view(sample["text"].chunk(0))
    chunks = _build_padded_chunks(data, offsets[:-1], offsets[1:])
    return LanguageModel(
        tuple(languages), gru.train(chunks, labels, units, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), overwriting any existing columns with those names.

    Prediction uses only the full, lowercased text. Texts that are null or have no letters get `UNDETERMINED`
    with score 0, as do all texts if the model has no languages. Ties between languages are broken
    alphabetically. Duplicate rows get the same result, and empty input returns no rows.
    """
    predict_udf = make_column_udf(
        docs.sparkSession, model.predict, "language string, score double"
    )
    prediction = predict_udf(F.expr(f"IF({_HAS_LETTER}, lower(text), NULL)"))
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, preserving the input schema.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_HAS_LETTER)
    scored = identify_languages(project(docs, "text", document="struct(*)"), model)
    return scored.filter(F.expr(_HAS_LETTER) & (F.col("score") >= min_score)).select(
        "document.*"
    )


def _sample_per_language(excerpts: DataFrame, rows_per_language: int) -> DataFrame:
    """Return the rows with the lowest `draw` hashes for each language, with their rank in `place`.

    A log-scale histogram of the hashes, with each bin 10% wider than the last, locates the cutoff. The task
    that ranks a language then receives only slightly more rows than it keeps, even with skewed data.
    """
    binned = with_columns(excerpts, band="floor(log(1.1D, draw + pow(2, 63) + 1))")
    histogram = aggregate(binned, ["lang", "band"], size="count(*)")
    histogram = with_columns(
        histogram, below="sum(size) OVER (PARTITION BY lang ORDER BY band) - size"
    )
    selected_bins = stage(histogram.filter(f"below < {rows_per_language:d}"), "bands")
    return top_k(
        skew_aware_join(binned, selected_bins, ["lang", "band"], "left_semi"),
        ["lang"],
        "draw, text",
        rows_per_language,
        "place",
    )


def _build_padded_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of `CHUNK_BYTES` tokens per start offset, padded past the end of its text."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    return np.where(
        positions < ends[:, None],
        data.take(positions, mode="clip"),
        np.int16(gru.PAD_TOKEN),
    )
