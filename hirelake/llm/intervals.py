"""Integer intervals stored as matrix rows whose last two columns are start and end (exclusive)."""

import numpy as np

from hirelake.llm.batches import lengths_to_offsets


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the intervals covering each position from 0 to ``size - 1``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size]


def split_into_segments(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct boundaries, and each interval as a pair of indices into them."""
    boundaries, indices = np.unique(intervals.ravel(), return_inverse=True)
    return boundaries, indices.reshape(-1, 2)


def expand_intervals(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each interval into its integers and concatenate the results in input order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Sort intervals and merge overlapping or adjacent ones, grouped by the leading columns."""
    intervals = intervals[np.lexsort(intervals.T[::-1])]
    is_new = np.ones(len(intervals), bool)
    is_new[1:] = (intervals[1:, :-2] != intervals[:-1, :-2]).any(axis=1)
    # Offset each group beyond the previous one so a single running maximum works for all groups.
    starts, ends = intervals[:, -2:].T + (is_new.cumsum() << 32)
    is_new[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    merged = intervals[is_new]
    merged[:, -1] = np.maximum.reduceat(intervals[:, -1], np.flatnonzero(is_new))
    return merged
