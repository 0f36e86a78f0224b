"""Split texts into overlapping segments so that identical byte windows always get the same key.

A window's key is its minimizer: the smallest hash among its anchor-length substrings. The key
depends only on the window's content and is usually shared by adjacent windows, so a run of windows
can be shuffled as a single segment.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import mix64, lengths_to_parent_indices, concat_ranges


class Segments(NamedTuple):
    """Segments as parallel arrays: source text index, start offset, length, key and content hash.

    A segment `is_periodic` if its key stays the same after the minimizer substring slides out of the
    window. Only periodic segments can contain the same window twice.
    """

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    digest: np.ndarray
    is_periodic: np.ndarray


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, zero-padding past the end of `data`."""
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    span = min(length, 8)
    words = np.ndarray(len(data) + length, "<i8", padded, strides=1)
    hashes = mix64(words << 8 * (8 - span))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * (mix64(np.array([span])) | 1) + hashes[step:]
        span += step
    return hashes[: len(data)]


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Split the texts at byte `offsets` in `data` so that every window belongs to exactly one segment."""
    anchors_per_window = window_size - anchor_size + 1
    hashes = substring_hashes(data, anchor_size)
    keys = _sliding_minimum(hashes, anchors_per_window)
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : max(len(keys), 1)] = keys[1:] != keys[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    owner = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    # Periodic text can keep the same key indefinitely, so long runs are split as well.
    segments_per_run = np.where(
        boundaries[:-1] < window_ends[owner],
        -(-np.diff(boundaries) // anchors_per_window),
        0,
    )
    run = lengths_to_parent_indices(segments_per_run)
    start = boundaries[run] + concat_ranges(0, segments_per_run) * anchors_per_window
    length = (
        np.minimum(boundaries[run + 1] - start, anchors_per_window) + window_size - 1
    )
    digest = length
    for anchor_offset in range(0, anchors_per_window + window_size - 1, anchor_size):
        digest = (
            mix64(digest)
            + hashes[start + np.minimum(anchor_offset, length - anchor_size)]
        )
    outgoing_minimizers = np.flatnonzero(hashes[: len(keys)] == keys)
    is_periodic = np.searchsorted(outgoing_minimizers, start) < np.searchsorted(
        outgoing_minimizers, start + length - window_size
    )
    return Segments(
        owner[run],
        start - offsets[owner[run]],
        length,
        keys[start],
        digest,
        is_periodic,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
