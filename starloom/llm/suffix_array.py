"""Find maximal repeats in a task's text segments using an enhanced suffix array.

The bottom-up traversal of longest common prefix (LCP) intervals follows Abouelhoda, Kurtz and
Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import lengths_to_offsets

# Sentinel for the byte preceding a segment. Treated as different from every byte, including itself.
NO_BYTE = -1


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of short suffixes, and each suffix's LCP length with its predecessor."""
    width = int(lengths.max(initial=0)) + 1
    # Padding is indistinguishable from zero bytes, so presort by length to break ties.
    order = np.argsort(lengths, kind="stable")
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    suffixes = sliding_window_view(padded, width)[starts[order]]
    suffixes *= np.tri(width, k=-1, dtype=np.uint8)[lengths[order]]
    lex_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    order = order[lex_order]
    suffixes = suffixes[lex_order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[
        np.arange(len(mismatches)), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    ] = True
    return order, np.concatenate(([0], mismatches.argmax(axis=1)))[: len(order)]


def find_maximal_repeats(
    lcp: np.ndarray, preceding_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a (first rank, suffix count, length) row for each LCP interval that represents a maximal repeat.

    `lcp` is the LCP array and `preceding_bytes` holds the byte before each sorted suffix. An
    interval's prefix is right-maximal by definition, and left-maximal if its suffixes are preceded
    by different bytes. Subtrees with only one distinct preceding byte are skipped.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    left_mismatches = (lcp > 0) & (
        (preceding_bytes != np.roll(preceding_bytes, 1)) | (preceding_bytes == NO_BYTE)
    )
    subtree_ids = lengths_to_offsets(lcp == 0)[1:]
    ranks = np.flatnonzero(np.bincount(subtree_ids, left_mismatches)[subtree_ids])
    repeats = np.fromiter(
        _scan_lcp_intervals(lcp[ranks].tolist(), left_mismatches[ranks].tolist()),
        np.dtype((np.int64, 3)),
    )
    repeats[:, 0] = ranks[repeats[:, 0]]
    return repeats


def _scan_lcp_intervals(
    lcp: Sequence[int], left_mismatches: Sequence[bool]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up. The stack holds the depth and first rank of each open interval."""
    stack = [(0, 0)]
    last_mismatch_rank = 0
    for rank, (depth, is_mismatch) in enumerate(
        zip([*lcp, 0], [*left_mismatches, False])
    ):
        first_rank = rank - 1
        while depth < stack[-1][0]:
            length, first_rank = stack.pop()
            if last_mismatch_rank > first_rank:
                yield first_rank, rank - first_rank, length
        if depth > stack[-1][0]:
            stack.append((depth, first_rank))
        if is_mismatch:
            last_mismatch_rank = rank
