"""Prefix filtering with token combinations, based on Wang et al., "Local Similarity Search for Unstructured Text".

Two similar sets must share one of their rarest tokens. A rare token is a selective signature on its
own, but a frequent one would match too many sets. Frequent tokens are therefore hashed into
classes, and only combinations of k tokens from the same class are signatures. The trade-off is a
longer prefix: the first k - 1 tokens of each class don't count towards its length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    mix64,
    to_flat_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)


class Signatures(NamedTuple):
    """Signatures as parallel arrays, sorted by `owner`, the row index of each signature's set.

    `reach` is the maximum size of a set that can still be similar to the owner if this is their first
    shared signature. A similar pair always shares a signature that is `indexed` for its smaller set.
    """

    owner: np.ndarray
    signature: np.ndarray
    reach: np.ndarray
    indexed: np.ndarray


@dataclass(frozen=True)
class PrefixFilter:
    """Signature generator for a Jaccard threshold of `percent` per cent, using combinations of `k` frequent tokens."""

    percent: int
    k: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.k < 2:
            raise ValueError(
                "The similarity must be 1 to 100 per cent, and a combination has at least two tokens"
            )

    def is_similar(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signatures(self, sets: pa.Table | pa.RecordBatch) -> Signatures:
        """Generate signatures from each set's `size`, `n_rare` and shared `tokens` (sorted rarest first).

        The number of classes scales with the set size rounded down to a power of two (its tier), so
        the number of combinations grows linearly rather than quadratically. A pair is matched in the
        tier of its smaller set, so each set is processed once per tier in which it could have a match.
        """
        size = to_flat_numpy(sets["size"])
        n_rare = to_flat_numpy(sets["n_rare"])
        n_shared = pc.list_value_length(sets["tokens"])
        n_shared = to_flat_numpy(n_shared)
        min_match_size = -(-self.percent * size // 100)
        own_tier = _size_tier(size)
        min_tier = _size_tier(min_match_size)
        set_idx = lengths_to_parent_indices(own_tier - min_tier + 1)
        tier = concat_ranges(min_tier, own_tier - min_tier + 1)
        # Use few enough classes that a similar pair must share at least k tokens in one of them.
        n_classes = (1 << tier) * self.percent // (300 * (self.k - 1))
        max_prefix_length = np.clip(
            (n_shared - min_match_size)[set_idx] + 1 + n_classes * (self.k - 1),
            0,
            n_shared[set_idx],
        )

        set_tier_idx = lengths_to_parent_indices(max_prefix_length)
        position = concat_ranges(0, max_prefix_length)
        owner = set_idx[set_tier_idx]
        token = to_flat_numpy(sets["tokens"])[
            lengths_to_offsets(n_shared)[owner] + position
        ]
        is_rare = position < n_rare[owner]
        in_own_tier = tier[set_tier_idx] == own_tier[owner]
        is_single_token = is_rare | (n_classes[set_tier_idx] == 0)
        class_order, rank_in_class = _sort_into_classes(
            np.flatnonzero(~is_single_token), token, set_tier_idx, n_classes
        )

        is_counted = is_single_token.copy()
        is_counted[class_order] = rank_in_class >= self.k - 1
        running_count = lengths_to_offsets(is_counted)
        max_overlap = n_shared[owner] - (
            running_count[:-1]
            - running_count[lengths_to_offsets(max_prefix_length)[set_tier_idx]]
        )
        max_match_size = (
            max_overlap * (100 + self.percent) // self.percent - size[owner]
        )
        in_prefix = is_counted & (max_match_size >= min_match_size[owner])

        single_idx = np.flatnonzero(
            in_prefix & is_single_token & (in_own_tier | ~is_rare)
        )
        last_idx, hashes = self._combinations(
            np.flatnonzero(in_prefix[class_order]), token[class_order], rank_in_class
        )
        end_idx = np.concatenate((single_idx, class_order[last_idx]))
        signature = np.concatenate(
            (token[single_idx], hashes + tier[set_tier_idx[class_order[last_idx]]])
        )
        order = np.argsort(end_idx, kind="stable")
        end_idx = end_idx[order]
        indexed = (in_own_tier & (max_match_size >= size[owner]))[end_idx]
        return Signatures(
            owner[end_idx], signature[order], max_match_size[end_idx], indexed
        )

    def _combinations(
        self, last_idx: np.ndarray, token: np.ndarray, rank_in_class: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each token at `last_idx` with every combination of k - 1 preceding tokens in its class."""
        current_idx, hashes = last_idx, token[last_idx]
        for _ in range(self.k - 1):
            n_choices = rank_in_class[current_idx]
            current_idx = concat_ranges(current_idx - n_choices, n_choices)
            last_idx = np.repeat(last_idx, n_choices)
            hashes = np.repeat(mix64(hashes), n_choices) + token[current_idx]
        return last_idx, hashes


def _size_tier(size: np.ndarray) -> np.ndarray:
    return np.frexp(size)[1].astype(np.int64) - 1


def _sort_into_classes(
    frequent_idx: np.ndarray,
    token: np.ndarray,
    set_tier_idx: np.ndarray,
    n_classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent tokens' indices sorted by class, and each token's zero-based rank in its class."""
    class_id = (
        lengths_to_offsets(n_classes)[set_tier_idx[frequent_idx]]
        + token[frequent_idx] % n_classes[set_tier_idx[frequent_idx]]
    )
    order = np.argsort(class_id, kind="stable")
    return frequent_idx[order], concat_ranges(0, find_runs(class_id[order])[1])
