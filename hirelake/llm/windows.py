"""Compact window generation and array operations for comparing aligned windows.

A *window* is ``width`` consecutive shingles, identified by its start index. In the Cartesian tree
over the shingle hashes, each node is the minimum of its subtree's range, so it is the min-hash of
every window in that range that contains it. A *compact window* represents all of those windows by
the node's index, ``anchor``, and the interval of start indices from ``first`` to ``last``. A text
of n shingles has about 2n / width compact windows per hash function.
"""

from collections.abc import Iterator

import numpy as np

from hirelake.llm.batches import lengths_to_offsets, find_true_runs
from hirelake.llm.intervals import count_interval_coverage


def generate_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(anchor, first, last)`` per tree level for the sequences delimited by ``offsets``.

    All trees are built together top-down, stopping at ranges shorter than a window. Hashes are
    compared by their upper 32 bits; on a tie, the leftmost becomes the parent.
    """
    # A range minimum query combines the spans at both ends with the aligned spans in between.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 4 * span <= width:
        minima = np.minimum(minima[:-span], minima[span:])
        span = 2 * span
    aligned_minima = np.append(minima[::span], np.uint64(0))
    ranges = np.column_stack([offsets[:-1], offsets[1:]])
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= width]):
        low, high = ranges.T
        interior_min = np.minimum.reduceat(
            aligned_minima, (ranges + (span - 1, 0)).ravel() // span
        )[::2]
        range_min = np.minimum(
            interior_min, np.minimum(minima[low], minima[high - span])
        )
        anchor = (range_min & 0xFFFFFFFF).view(np.int64)
        yield anchor, np.maximum(low, anchor - width + 1), np.minimum(
            anchor, high - width
        )
        ranges = np.column_stack([low, anchor, anchor + 1, high]).reshape(-1, 2)


def count_distinct_per_window(items: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct 32-bit items in each window as its width minus its duplicates."""
    sorted_keys = np.sort(
        items.astype(np.uint64) << 32 | np.arange(len(items), dtype=np.uint64)
    )
    duplicates = np.flatnonzero(np.diff(sorted_keys) < width)
    prev_pos, next_pos = (
        (sorted_keys[idx] & 0xFFFFFFFF).view(np.int64)
        for idx in (duplicates, duplicates + 1)
    )
    num_windows = len(items) - width + 1
    intervals = np.maximum(next_pos - width + 1, 0), np.minimum(
        prev_pos + 1, num_windows
    )
    return width - count_interval_coverage(*intervals, num_windows)


def similar_window_mask(
    left: np.ndarray, right: np.ndarray, width: int, min_percent: int
) -> np.ndarray:
    """Return a mask of aligned windows with Jaccard similarity of at least ``min_percent``."""
    union = count_distinct_per_window(
        np.column_stack([left, right]).ravel(), 2 * width
    )[::2]
    intersection = (
        count_distinct_per_window(left, width)
        + count_distinct_per_window(right, width)
        - union
    )
    return 100 * intersection >= min_percent * union


def equal_window_mask(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of aligned windows that are identical in ``left`` and ``right``."""
    cumulative_mismatches = lengths_to_offsets(left != right)
    return cumulative_mismatches[width:] == cumulative_mismatches[:-width]


def find_shared_ranges(
    left: np.ndarray, right: np.ndarray, width: int, mask: np.ndarray
) -> np.ndarray:
    """Return the shingle range covered by each run of windows selected by ``mask``.

    A similar window can extend into unrelated text, so each range is trimmed to start and end on
    a shingle that also occurs in the aligned window of ``right``.
    """

    def is_shared(starts: np.ndarray) -> np.ndarray:
        indices = starts[:, None] + np.arange(width)
        return (left[indices][:, :, None] == right[indices][:, None, :]).any(axis=2)

    first, last = (find_true_runs(mask) - (0, 1)).T
    trim_start = is_shared(first).argmax(axis=1)
    trim_end = is_shared(last)[:, ::-1].argmax(axis=1)
    return np.column_stack([first + trim_start, last + width - trim_end])
