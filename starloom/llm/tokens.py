"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.arrays import (
    to_binary_array,
    byte_view,
    to_flat_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from starloom.llm.tasks import Columns, map_texts
from starloom.operators.frames import project

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20
# Each tokenizer result uses about a kilobyte, regardless of word length.
_WORDS_PER_BATCH = 2048


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: doc_id, piece (0-based), start, length, and ids as little-endian 32-bit integers.

    Each document is encoded as its token ids followed by `eos_id`, so a null or empty text yields one
    token. Only documents longer than `max_length` are split: the first piece holds the remainder and
    all later pieces are full. Every input row is a separate document, even if its id is null or duplicated.
    `tokenizer_file` is a `tokenizers` JSON file that must be readable on every executor.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, end_offsets = _load_encoder(tokenizer_file).encode(batch["text"])
        ids = np.insert(ids, end_offsets, eos_id)
        n_tokens = np.diff(end_offsets, prepend=0) + 1
        n_pieces = -(-n_tokens // max_length)
        first_lengths = (n_tokens - 1) % max_length + 1
        doc_indices = lengths_to_parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.where(piece_indices == 0, first_lengths[doc_indices], max_length)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": first_lengths[doc_indices] + piece_indices * max_length - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        }

    texts = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """A tokenizer wrapper that encodes each distinct word once, when that is equivalent to encoding whole texts.

    It is reused across tasks, so its word cache is stored in two flat arrays totalling at most `CACHE_BYTES`.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known_words = self._known_ids = pa.array([], pa.binary())
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset within them."""
        data, text_offsets = byte_view(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = byte_view(self._ids(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]
            // ID_TYPE.itemsize,
        )

    def _ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache lookup builds its hash table on `words`, the smaller side."""
        match_indices = to_flat_numpy(
            pc.index_in(self._known_words, words).fill_null(-1)
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        batches = (
            new_words.slice(start, _WORDS_PER_BATCH)
            for start in range(0, len(cache_misses), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._tokenize, batches)])
        if (
            self._by_word
            and self._known_words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [word.decode(errors="replace") for word in to_flat_numpy(words)]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)) * ID_TYPE.itemsize
        )
        return to_binary_array(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow a known non-whitespace character. No byte-level token crosses these boundaries."""
    follows_non_whitespace = np.zeros(len(data) + 3, bool)
    follows_non_whitespace[1:-2] = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead bytes that never start a Unicode whitespace character.
    follows_non_whitespace[2:-1] |= (data >= 0xC3) & (data <= 0xDF)
    follows_non_whitespace[3:] |= (data >= 0xE4) & (data <= 0xEF)
    return np.append(follows_non_whitespace[:-3] & (data == 0x20), False)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Encoder(tokenizer)
