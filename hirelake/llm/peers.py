"""Compare the later occurrences of a min-hash with each other.

A *peer* is a compact window and its shingles, stored in ``2 * width - 1`` columns centered on the
anchor, so peers with the same min-hash are aligned column by column. Each peer is compared with
all peers from earlier documents, skipping pairs that overlap too little or cannot remove more text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, greatest, least, pmod

from hirelake.llm.batches import map_groups, slice_by_size
from hirelake.llm.intervals import merge_intervals, expand_intervals
from hirelake.llm.windows import (
    count_distinct_per_window,
    find_shared_ranges,
    similar_window_mask,
)
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import Stage

_PART_PEERS = 2**11
_ROWS_PER_BATCH = 2**12
_PAIRS_PER_BATCH = 2**20
_RANGE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("source_id", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)


def find_similar_peer_ranges(
    peers: DataFrame, width: int, percent: int, stage: Stage
) -> DataFrame:
    """Find the shingle ranges (``start``, ``end``) of ``doc_id`` similar to one in ``source_id``.

    ``peers`` has ``key``, ``doc_id``, ``anchor``, ``first``, ``last``, ``shingles`` and ``cut``, a
    bitmask of the shingles already marked for removal. Large groups are hash-partitioned, and
    each pair of partitions is compared in one tile.
    """
    num_parts = ceil(count("*") / _PART_PEERS).cast("int").alias("parts")
    large_groups = stage(peers.groupBy("key").agg(num_parts).filter("parts > 2"))
    tiles = (
        peers.join(broadcast_if_small(large_groups), "key", "left")
        .fillna(1, ["parts"])
        .withColumn("part", pmod(F.hash("doc_id", "anchor"), col("parts")))
        .withColumn("other", explode(expr("sequence(0, parts - 1)")))
        .filter("other != part OR parts = 1")
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "part", "other")
    )

    def compare_peers(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        ranges = [
            np.empty((0, 4), np.int64),
            *_Tiles(batch, offsets, width, percent).ranges(),
        ]
        return pa.record_batch(list(np.vstack(ranges).T), _RANGE_SCHEMA.names).cast(
            _RANGE_SCHEMA
        )

    return map_groups(
        tiles, ["key", "low", "high"], compare_peers, _RANGE_SCHEMA, ["doc_id", "first"]
    )


def _window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each sliding window of each row."""
    prefix_sums = np.pad(mask, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _find_previous_occurrences(items: np.ndarray) -> np.ndarray:
    """Return the column index of each item's previous occurrence in its row, or -1 if none."""
    order = np.argsort(items, axis=1, kind="stable")
    sorted_items = np.take_along_axis(items, order, 1)
    previous = np.full(items.shape, -1, np.int32)
    predecessors = np.where(
        sorted_items[:, 1:] == sorted_items[:, :-1], order[:, :-1], -1
    )
    np.put_along_axis(previous, order[:, 1:], predecessors, 1)
    return previous


def _binaries_to_matrix(binaries: pa.Array, dtype: type) -> np.ndarray:
    content = b"".join(binaries.to_numpy(zero_copy_only=False))
    return np.frombuffer(content, dtype).reshape(len(binaries), -1)


class _Tiles:
    """A batch of tiles stored as matrices with one row per peer, sorted by document per tile."""

    def __init__(
        self, batch: pa.RecordBatch, offsets: np.ndarray, width: int, percent: int
    ):
        self.width, self.percent = width, percent
        self.doc_id, anchor, first, last = (
            batch[name].to_numpy() for name in ("doc_id", "anchor", "first", "last")
        )
        self.tile = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.rank = np.arange(batch.num_rows) - offsets[self.tile]
        self.origin = anchor - width + 1
        self.shingles = _binaries_to_matrix(batch["shingles"], np.uint32)
        self.is_cut = (
            np.unpackbits(_binaries_to_matrix(batch["cut"], np.uint8), 1, 2 * width - 1)
            > 0
        )
        positions = self.origin[:, None] + np.arange(2 * width - 1, dtype=np.int32)
        self.is_window = (positions >= first[:, None]) & (positions <= last[:, None])
        self.is_held = (positions >= first[:, None]) & (
            positions < last[:, None] + width
        )

        # Minimum overlap a window needs to match, even against the smallest set in its tile.
        sizes = count_distinct_per_window(
            np.pad(self.shingles.ravel(), (0, width - 1)), width
        )
        sizes = np.where(self.is_window, sizes.reshape(positions.shape), width)[
            :, :width
        ]
        min_size = np.minimum.reduceat(sizes.min(axis=1), offsets[:-1])[self.tile, None]
        neg_size_bound = -percent * sizes // 100
        neg_pair_bound = -percent * (sizes + min_size) // (100 + percent)
        self.needed = np.maximum(-np.minimum(neg_size_bound, neg_pair_bound), 1)
        self.spare = sizes - self.needed
        self.previous = _find_previous_occurrences(self.shingles)

    def ranges(self) -> Iterator[np.ndarray]:
        """Yield similar ranges, scanning sources in growing batches to prune duplicates early."""
        low, high = 0, 1
        while low < self.rank.max():
            sources = np.flatnonzero((self.rank >= low) & (self.rank < high))
            rows = np.flatnonzero(
                (self.rank > low) & (self.is_held & ~self.is_cut).any(axis=1)
            )
            for pairs in self._pairs(rows, sources):
                for start in range(0, len(pairs), _ROWS_PER_BATCH):
                    yield self._verify(*pairs[start : start + _ROWS_PER_BATCH].T)
            low, high = high, 4 * high

    def _items(self, rows: np.ndarray) -> np.ndarray:
        return self.tile[rows, None] << 32 | self.shingles[rows]

    def _pairs(self, rows: np.ndarray, sources: np.ndarray) -> Iterator[np.ndarray]:
        """Pair each row with sources from earlier documents containing one of its probe shingles."""
        source_keys = self._items(sources)[self.is_held[sources]]
        order = np.argsort(source_keys, kind="stable")
        postings = sources.repeat(self.is_held[sources].sum(axis=1))[order]
        index_keys, starts, counts = np.unique(
            source_keys[order], return_index=True, return_counts=True
        )

        row_keys = self._items(rows)
        key_idx = np.minimum(index_keys.searchsorted(row_keys), len(index_keys) - 1)
        is_earlier = self.doc_id[postings[starts]][key_idx] < self.doc_id[rows, None]
        counts = np.where(
            self.is_held[rows] & (index_keys[key_idx] == row_keys) & is_earlier,
            counts[key_idx],
            0,
        )
        counts *= self._telling(rows, counts)
        totals = counts.sum(axis=1)
        for batch_slice in slice_by_size(totals, _PAIRS_PER_BATCH):
            is_probe = counts[batch_slice] > 0
            left = rows[batch_slice].repeat(totals[batch_slice])
            right = postings[
                expand_intervals(
                    starts[key_idx[batch_slice][is_probe]],
                    counts[batch_slice][is_probe],
                )
            ]
            pairs = np.unique(
                (left << 32 | right)[self.doc_id[right] < self.doc_id[left]]
            )
            yield np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF])

    def _telling(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a mask of probe shingles: a source must contain one to remove more from the row.

        By prefix filtering, a source missing at most n of a window's distinct shingles contains one
        of the n + 1 rarest. If a window has a single removed range, only a shared shingle outside
        that range can extend it, so those shingles are probed instead when that is cheaper.
        """
        width = self.width
        is_removed = self.is_cut[rows]
        min_overlap = self.needed[rows]
        has_remaining = self.is_window[rows, :width] & (
            _window_sums(is_removed, width) < width
        )
        windows = np.argwhere(
            has_remaining & (_window_sums(counts > 0, width) >= min_overlap)
        )
        is_probe = np.zeros(counts.shape, bool)
        for offset in range(0, len(windows), _ROWS_PER_BATCH):
            row, start = windows[offset : offset + _ROWS_PER_BATCH].T
            cells = row[:, None], start[:, None] + np.arange(width)
            frequencies = counts[cells]
            removed = is_removed[cells]
            is_repeat = self.previous[rows[row, None], cells[1]] >= start[:, None]
            sort_keys = np.where(
                is_repeat, 2**62, frequencies * width + np.arange(width)
            )
            limit = np.sort(sort_keys)[
                np.arange(len(row)), self.spare[rows[row], start]
            ]
            in_prefix = sort_keys <= limit[:, None]
            has_one_range = (
                removed[:, 0] + (removed[:, 1:] > removed[:, :-1]).sum(axis=1) == 1
            )
            is_cheaper = (frequencies * ~removed).sum(axis=1) < (
                frequencies * in_prefix
            ).sum(axis=1)
            window, column = np.where(
                (has_one_range & is_cheaper)[:, None], ~removed, in_prefix
            ).nonzero()
            is_probe[row[window], start[window] + column] = True
        return is_probe

    def _verify(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return ranges similar to their source, marking those of ``width`` or more as removed."""
        width = self.width
        doc_shingles, source_shingles = (
            np.pad(self.shingles[idx].ravel(), (0, width - 1))
            for idx in (rows, sources)
        )
        is_window = (self.is_window[rows] & self.is_window[sources]).ravel()
        is_similar = is_window & similar_window_mask(
            doc_shingles, source_shingles, width, self.percent
        )
        start, end = find_shared_ranges(
            doc_shingles, source_shingles, width, is_similar
        ).T
        (pair, column), length = np.divmod(start, 2 * width - 1), end - start
        row = rows[pair]
        removed_length = np.where(length >= width, length, 0)
        self.is_cut[
            row.repeat(removed_length), expand_intervals(column, removed_length)
        ] = True
        start = self.origin[row] + column
        ids = self.doc_id[row], self.doc_id[sources[pair]]
        return merge_intervals(np.column_stack([*ids, start, start + length]))
