"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, reduce every text to its compact windows (see ``windows``).
   Group the windows by min-hash and match each to the earliest one in its group.
2. Join each text's intervals across hash functions. Windows covered by enough intervals become
   candidates, each aligned with a source on their shared anchor.
3. Verify candidates against the shingles of both sides, which are shuffled in small blocks.
4. Compare candidates without an exact source match to each other (see ``peers``), because the
   earliest document with a min-hash may lack the rest of a passage that later documents share.

Exact duplicates are therefore always found. With the defaults, a window that is exactly 80%
similar to its source becomes a candidate with probability 99.8%, and each additional window in a
passage increases recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.expressions import unique_column_name
from hirelake.llm.batches import (
    Batches,
    make_batch_udf,
    map_groups,
    lengths_to_offsets,
    make_row_udf,
    find_true_runs,
    slice_by_size,
    sanitize_text,
    with_struct_fields,
)
from hirelake.llm.groups import find_later_occurrences, deduplicate_by_key, quoted
from hirelake.llm.intervals import (
    count_interval_coverage,
    merge_intervals,
    expand_intervals,
    split_into_segments,
)
from hirelake.llm.peers import find_similar_peer_ranges
from hirelake.llm.shingles import generate_hash_multipliers, shingle_hashes, text_bytes
from hirelake.llm.windows import (
    generate_compact_windows,
    equal_window_mask,
    find_shared_ranges,
    similar_window_mask,
)
from hirelake.operators.skew import deterministic_salt
from hirelake.session import Stage, staged, staging

# Texts are processed in chunks of this many windows, so group size is independent of text length.
# The ``stretch`` column holds the chunk index.
CHUNK_SIZE = 2**15
_BLOCK_SIZE = 128
_SHINGLES_PER_BATCH = 2**17
# Verify candidates in multiple passes so only a fraction of their blocks is on disk at a time.
_NUM_PASSES = 2


def _integer_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [
        (name, pa.int64() if name.endswith("_id") else pa.int32()) for name in names
    ]


# A chunk's compact windows for one min-hash. ``places`` packs (anchor, first, last) for each.
_WINDOW_SCHEMA = pa.schema(
    [
        ("key", pa.int64()),
        *_integer_fields("doc_id", "stretch", "anchor"),
        ("places", pa.binary()),
    ]
)
_POSITION_BYTES = 12
_COMPACT_WINDOW_FIELDS = [
    ("key", pa.int64()),
    *_integer_fields("anchor", "first", "last"),
]
_CANDIDATE_SCHEMA = pa.schema(
    [
        *_integer_fields("doc_id", "stretch"),
        (
            "alignments",
            pa.list_(pa.struct(_integer_fields("source_id", "shift", "start", "end"))),
        ),
        ("backed", pa.list_(pa.struct(_COMPACT_WINDOW_FIELDS))),
        ("needs", pa.list_(pa.struct(_integer_fields("owner_id", "number")))),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct(_integer_fields("start", "end", "source_id")))
_PEERS_TYPE = pa.list_(
    pa.struct(
        [*_COMPACT_WINDOW_FIELDS, ("shingles", pa.binary()), ("cut", pa.binary())]
    )
)
_VERIFIED_TYPE = pa.struct([("spans", _SPANS_TYPE), ("peers", _PEERS_TYPE)])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed_words", pa.int64()), ("passages", _SPANS_TYPE)]
)


@dataclass(frozen=True)
class CompactWindows:
    """Passage deduplication settings. A candidate must match on ``votes`` of ``hashes`` hashes."""

    passage_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    votes: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.passage_words
            and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and votes within the hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.passage_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Remove passages from ``text`` that duplicate one in a document with a smaller ``doc_id``.

    Adds ``removed_words`` and ``passages``. Each removed passage has a ``start`` and ``end``
    (exclusive) in code points of the original text, and the ``source_id`` matched at its start.
    Surrounding whitespace is preserved, as are passages that repeat only within one document.

    Null and short texts are unchanged. Rows are deduplicated by id, keeping the row with the
    maximum text. Rows with a null id are never compared. Existing columns with the two new names
    are replaced, and all others pass through.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    spans_col = unique_column_name(docs, "spans")
    texts = unique_docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    with staging(docs.sparkSession) as stage:
        spans = _find_repeated_spans(texts, method, stage)
        spans = staged(
            spans.groupBy("doc_id").agg(collect_list("span").alias(spans_col))
        )
    null_id_docs = docs.filter("doc_id IS NULL").withColumn(spans_col, lit(None))
    joined = unique_docs.join(spans, "doc_id", "left").select(
        *map(quoted, docs.columns), spans_col
    )
    # Send only texts that have spans to the Python UDF.
    udf_input = when(
        col(spans_col).isNotNull(), struct(sanitize_text("text"), spans_col)
    )
    cleaned = make_row_udf(
        lambda row: row and _remove_passages(*row.values(), method),
        _REMOVAL_RESULT_TYPE,
    )(udf_input)
    record = struct(
        coalesce(cleaned["text"], "text").alias("text"),
        zeroifnull(cleaned["removed_words"]).alias("removed_words"),
        coalesce(cleaned["passages"], array()).alias("passages"),
    )
    return with_struct_fields(
        joined.union(null_id_docs), record, _REMOVAL_RESULT_TYPE.names
    ).drop(spans_col)


def _find_repeated_spans(
    texts: DataFrame, method: CompactWindows, stage: Stage
) -> DataFrame:
    """Return ``doc_id`` and ``span`` (in word offsets) for each duplicate. Spans may overlap."""
    hits = find_later_occurrences(
        texts,
        ["doc_id", "anchor"],
        lambda batches: _generate_window_batches(batches, method),
        _WINDOW_SCHEMA,
        # Include the earliest row if it has multiple positions. Later rows align only with its
        # first position, so its remaining positions are matched as later occurrences too.
        earliest_if=f"length(places) > {_POSITION_BYTES}",
    ).select("key", "doc_id", "stretch", "first_doc_id", "first_anchor", "places")
    candidates = stage(_join_intervals(hits, method))
    verify_udf = make_batch_udf(
        lambda batches: _verify_batches(batches, method), _VERIFIED_TYPE
    )
    record = verify_udf(struct("doc_id", "alignments", "backed", "blocks"))

    def verify_pass(pass_idx: int) -> DataFrame:
        subset = candidates.filter(
            pmod(xxhash64("doc_id", "stretch"), lit(_NUM_PASSES)) == pass_idx
        )
        results = _with_blocks(subset, texts, method).select(
            "doc_id", record.alias("found")
        )
        return stage(results.select("doc_id", "found.*"))

    verified = reduce(DataFrame.union, map(verify_pass, range(_NUM_PASSES)))
    peers = verified.select("doc_id", inline("peers"))
    peer_ranges = find_similar_peer_ranges(peers, method.width, method.percent, stage)
    word_span_expr = (
        f"struct(start, end + {method.shingle_words - 1} AS end, source_id)"
    )
    return (
        verified.select("doc_id", explode("spans").alias("span"))
        .union(peer_ranges.selectExpr("doc_id", word_span_expr))
        .filter("span.source_id != doc_id")
    )


def _compute_chunk_windows(
    chunks: list[tuple[int, int, np.ndarray]], method: CompactWindows
) -> Batches:
    """Emit one row per hash function, chunk and min-hash, so repetitive texts yield few rows."""
    doc_ids, starts, sequences = zip(*chunks)
    shingles = np.concatenate(sequences)
    offsets = lengths_to_offsets([*map(len, sequences)])
    for multiplier in generate_hash_multipliers("windows", method.hashes):
        hashes = shingles * multiplier
        positions = np.hstack(
            list(generate_compact_windows(hashes, offsets, method.width))
        )
        positions = positions[:, np.lexsort([positions[0], hashes[positions[0]]])]
        keys = hashes[positions[0]]
        chunk_idx = offsets.searchsorted(positions[0], "right") - 1
        doc_positions = (positions + (starts - offsets[:-1])[chunk_idx]).T.astype(
            np.int32, order="C"
        )

        is_boundary = (keys[1:] != keys[:-1]) | (chunk_idx[1:] != chunk_idx[:-1])
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
            np.int32
        )
        group_starts = bounds[:-1]
        buffers = [
            None,
            pa.py_buffer(bounds * _POSITION_BYTES),
            pa.py_buffer(doc_positions),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
        owner_ids, (anchor, first, _) = (
            np.array(doc_ids)[chunk_idx[group_starts]],
            doc_positions[group_starts].T,
        )
        columns = [
            keys[group_starts].view(np.int64),
            owner_ids,
            first // CHUNK_SIZE,
            anchor,
            packed,
        ]
        yield pa.record_batch(columns, _WINDOW_SCHEMA)


def _generate_window_batches(batches: Batches, method: CompactWindows) -> Batches:
    pending_chunks, num_shingles = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            shingles = shingle_hashes(text.as_py(), method.shingle_words)
            for start in range(0, len(shingles) - method.width + 1, CHUNK_SIZE):
                chunk = shingles[start : start + CHUNK_SIZE + method.width - 1]
                pending_chunks.append((doc_id, start, chunk))
                num_shingles += len(chunk)
                if num_shingles >= _SHINGLES_PER_BATCH:
                    yield from _compute_chunk_windows(pending_chunks, method)
                    pending_chunks, num_shingles = [], 0
    if pending_chunks:
        yield from _compute_chunk_windows(pending_chunks, method)


def _join_intervals(hits: DataFrame, method: CompactWindows) -> DataFrame:
    """Return each chunk's window ranges to verify against a source, and their compact windows.

    Intervals from the same hash function never overlap, so the number of intervals covering a
    window is its vote count.
    """

    def build_candidates(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        counts = pc.binary_length(batch["places"]).to_numpy() // _POSITION_BYTES
        anchor, first, last = (
            _binaries_to_array(batch["places"], np.int32).reshape(-1, 3).T
        )
        hit_idx = np.repeat(np.arange(batch.num_rows), counts)
        row = offsets.searchsorted(hit_idx, "right") - 1
        chunk_keys = batch.select(["doc_id", "stretch"]).take(offsets[:-1])

        # Offset the chunks into disjoint ranges so that a single sweep covers all of them.
        edges, spans = split_into_segments(
            np.column_stack([first, last + 1]) + (row << 32)[:, None]
        )
        votes = count_interval_coverage(*spans.T, len(edges))
        is_candidate = (
            np.diff(lengths_to_offsets(votes >= method.votes)[spans]).ravel() > 0
        )
        source_id = batch["first_doc_id"].to_numpy()[hit_idx]
        shift = batch["first_anchor"].to_numpy()[hit_idx] - anchor
        alignments = merge_intervals(
            np.column_stack([row, source_id, shift, first, last + 1])[is_candidate]
        )
        key = batch["key"].to_numpy()[hit_idx]
        windows = np.column_stack([row, key, anchor, first, last])[is_candidate]

        matrices = (
            alignments,
            windows,
            _find_required_blocks(alignments, chunk_keys["doc_id"].to_numpy(), method),
        )
        lists = (
            _matrix_to_struct_lists(*args, chunk_keys.num_rows)
            for args in zip(matrices, _CANDIDATE_SCHEMA.types[2:])
        )
        return pa.record_batch([*chunk_keys.columns, *lists], _CANDIDATE_SCHEMA).take(
            np.unique(alignments[:, 0])
        )

    return map_groups(hits, ["doc_id", "stretch"], build_candidates, _CANDIDATE_SCHEMA)


def _find_required_blocks(
    alignments: np.ndarray, doc_ids: np.ndarray, method: CompactWindows
) -> np.ndarray:
    """Return the distinct (row, owner id, block number) entries for both sides of the alignments."""
    row, source_id, shift, start, end = alignments.T
    sides = []
    for owner_id, offset in ((doc_ids[row], 0), (source_id, shift)):
        first = np.maximum(start + offset, 0)
        last = end + offset + method.width - 2
        sides.append(
            np.column_stack(
                [row, owner_id, first // _BLOCK_SIZE, last // _BLOCK_SIZE + 1]
            )
        )
    ranges = merge_intervals(np.vstack(sides))
    counts = ranges[:, 3] - ranges[:, 2]
    return np.column_stack(
        [ranges[:, :2].repeat(counts, axis=0), expand_intervals(ranges[:, 2], counts)]
    )


def _binaries_to_array(binaries: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.to_numpy(zero_copy_only=False)), dtype)


def _matrix_to_struct_lists(
    matrix: np.ndarray, list_type: pa.ListType, num_rows: int
) -> pa.ListArray:
    """Convert a matrix to lists of structs. Its first column holds sorted output row indices."""
    return _build_struct_lists(matrix[:, 0], list(matrix.T[1:]), list_type, num_rows)


def _build_struct_lists(
    row: np.ndarray, fields: list, list_type: pa.ListType, num_rows: int
) -> pa.ListArray:
    items = pa.StructArray.from_arrays(fields, list_type.value_type.names).cast(
        list_type.value_type
    )
    return pa.ListArray.from_arrays(row.searchsorted(np.arange(num_rows + 1)), items)


def _flatten_struct_lists(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices and the named integer fields."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths())
    items = lists.flatten()
    return [row, *(items.field(name).to_numpy().astype(np.int64) for name in names)]


def _with_blocks(
    candidates: DataFrame, texts: DataFrame, method: CompactWindows
) -> DataFrame:
    """Add a ``blocks`` column with the shingle blocks needed by both sides of the alignments."""

    def extract_blocks(row: dict) -> list[bytes]:
        # The upper 32 bits are enough to distinguish shingles within one alignment.
        shingles = (shingle_hashes(row["text"], method.shingle_words) >> 32).astype(
            np.uint32
        )
        return [
            shingles[i * _BLOCK_SIZE : (i + 1) * _BLOCK_SIZE].tobytes()
            for i in row["numbers"]
        ]

    salt = deterministic_salt("doc_id").alias("salt")
    block_requests = candidates.select("doc_id", "stretch", salt, inline("needs"))
    requests_by_owner = (
        block_requests.groupBy("owner_id", "number")
        .agg(collect_set("salt").alias("salts"))
        .groupBy("owner_id")
        .agg(collect_list(struct("number", "salts")).alias("asked"))
    )
    udf_input = struct("text", col("asked.number").alias("numbers"))
    content = make_row_udf(extract_blocks, pa.list_(pa.binary()))(udf_input)
    # Replicate each block once per requested salt so that hot blocks don't skew the join.
    blocks = (
        texts.withColumnRenamed("doc_id", "owner_id")
        .join(requests_by_owner, "owner_id")
        .select(
            "owner_id", inline(arrays_zip("asked", content)).alias("block", "shingles")
        )
        .select(
            "owner_id", "block.number", explode("block.salts").alias("salt"), "shingles"
        )
    )
    block = struct("owner_id", "number", "shingles")
    blocks_by_chunk = (
        block_requests.join(blocks, ["owner_id", "number", "salt"])
        .groupBy("doc_id", "stretch")
        .agg(sort_array(collect_list(block)).alias("blocks"))
    )
    return candidates.join(blocks_by_chunk, ["doc_id", "stretch"])


class _ShingleBlocks:
    """Flat array of the blocks for a batch of chunks. A text's consecutive blocks are contiguous."""

    def __init__(self, lists: pa.ListArray):
        row, owner_id, block_number = _flatten_struct_lists(lists, "owner_id", "number")
        content = lists.flatten().field("shingles")
        self.shingles = _binaries_to_array(content, np.uint32)
        self._offsets = lengths_to_offsets(
            pc.binary_length(content).to_numpy() // self.shingles.itemsize
        )
        self._owners = np.unique(owner_id)
        self._keys = self._key(row, owner_id, block_number)

    def find(
        self,
        row: np.ndarray,
        owner_id: np.ndarray,
        start: np.ndarray,
        count: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the array offset and length of each shingle range, clipped to its text's end."""
        _, last = endpoints = np.stack([start, start + count - 1])
        low, high = self._keys.searchsorted(
            self._key(row, owner_id, endpoints // _BLOCK_SIZE)
        )
        begin = self._offsets[low] + start % _BLOCK_SIZE
        end = np.minimum(
            self._offsets[high] + last % _BLOCK_SIZE + 1, self._offsets[high + 1]
        )
        return begin, end - begin

    def _key(
        self, row: np.ndarray, owner_id: np.ndarray, block_number: np.ndarray
    ) -> np.ndarray:
        return (
            row * len(self._owners) + self._owners.searchsorted(owner_id)
        ) << 32 | block_number


def _verify_batches(
    batches: Iterator[pa.Array], method: CompactWindows
) -> Iterator[pa.Array]:
    for chunks in batches:
        row, start, end = _flatten_struct_lists(
            chunks.field("alignments"), "start", "end"
        )
        sizes = np.bincount(row, end - start + method.width, len(chunks)).astype(
            np.int64
        )
        for batch_slice in slice_by_size(sizes, _SHINGLES_PER_BATCH):
            blocks = _ShingleBlocks(chunks[batch_slice].field("blocks"))
            spans, exact_matches = _verify(chunks[batch_slice], blocks, method)
            peers = _build_peers(
                chunks[batch_slice], blocks, spans, exact_matches, method
            )
            yield pa.StructArray.from_arrays([spans, peers], _VERIFIED_TYPE.names)


def _verify(
    chunks: pa.StructArray, blocks: _ShingleBlocks, method: CompactWindows
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the spans similar to their source, and the exact-match window ranges in ``blocks``."""
    width = method.width
    fields = ("source_id", "shift", "start", "end")
    row, source_id, shift, start, end = _flatten_struct_lists(
        chunks.field("alignments"), *fields
    )
    # Skip windows that extend past either end of the source, as they have no counterpart.
    start = np.maximum(start, -shift)
    source_begin, count = blocks.find(
        row, source_id, start + shift, end - start + width - 1
    )
    doc_begin, _ = blocks.find(
        row, chunks.field("doc_id").to_numpy()[row], start, count
    )

    # Concatenate all alignments and compare them as two sequences, padded to at least one window.
    doc_shingles, source_shingles = (
        np.pad(blocks.shingles[expand_intervals(begin, count)], (0, width))
        for begin in (doc_begin, source_begin)
    )
    offsets = lengths_to_offsets(count)
    is_window = np.zeros(len(doc_shingles) - width + 1, bool)
    is_window[expand_intervals(offsets[:-1], np.maximum(count - width + 1, 0))] = True

    def rebase_ranges(
        ranges: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        alignment_idx = offsets.searchsorted(ranges[:, 0], "right") - 1
        return alignment_idx, ranges + (origins - offsets[:-1])[alignment_idx, None]

    is_similar = is_window & similar_window_mask(
        doc_shingles, source_shingles, width, method.percent
    )
    alignment_idx, ranges = rebase_ranges(
        find_shared_ranges(doc_shingles, source_shingles, width, is_similar), start
    )
    spans = np.column_stack(
        [
            row[alignment_idx],
            ranges + (0, method.shingle_words - 1),
            source_id[alignment_idx],
        ]
    )
    _, exact_matches = rebase_ranges(
        find_true_runs(
            is_window & equal_window_mask(doc_shingles, source_shingles, width)
        ),
        doc_begin,
    )
    return _matrix_to_struct_lists(spans, _SPANS_TYPE, len(chunks)), exact_matches


def _build_peers(
    chunks: pa.StructArray,
    blocks: _ShingleBlocks,
    spans: pa.ListArray,
    exact_matches: np.ndarray,
    method: CompactWindows,
) -> pa.ListArray:
    """Build peers from the candidate compact windows not fully covered by ``exact_matches``.

    Approximate matches are kept, since a later text may be similar to them but not to their source.
    """
    width = method.width
    size = len(blocks.shingles)
    doc_ids = chunks.field("doc_id").to_numpy()
    merged = merge_intervals(
        np.column_stack(_flatten_struct_lists(spans, "source_id", "start", "end"))
    )
    is_long = merged[:, 3] - merged[:, 2] >= method.passage_words
    row, _, start, end = merged[is_long & (merged[:, 1] != doc_ids[merged[:, 0]])].T
    begin, count = blocks.find(
        row, doc_ids[row], start, end - start - method.shingle_words + 1
    )
    is_removed = count_interval_coverage(begin, begin + count, size) > 0

    windows = np.stack(
        _flatten_struct_lists(chunks.field("backed"), "key", "anchor", "first", "last")
    )
    row, _, anchor, first, last = windows
    begin, count = blocks.find(row, doc_ids[row], first, last - first + 1)
    unmatched_cumsum = lengths_to_offsets(
        count_interval_coverage(*exact_matches.T, size) == 0
    )
    is_peer = unmatched_cumsum[begin + count] > unmatched_cumsum[begin]

    offsets = (anchor - first)[is_peer, None] + np.arange(1 - width, width)
    in_bounds = (offsets >= 0) & (offsets < count[is_peer, None] + width - 1)
    indices = begin[is_peer, None] + offsets * in_bounds
    matrices = blocks.shingles[indices] * in_bounds, np.packbits(
        is_removed[indices] & in_bounds, axis=1
    )
    content = [
        pa.array([values.tobytes() for values in matrix], pa.binary())
        for matrix in matrices
    ]
    return _build_struct_lists(
        row[is_peer], [*windows[1:, is_peer], *content], _PEERS_TYPE, len(chunks)
    )


def _merge_spans(
    spans: list[dict], method: CompactWindows
) -> Iterator[tuple[int, int, int]]:
    """Merge spans per source, drop those shorter than a passage, then merge across sources."""
    merged = merge_intervals(
        np.array([(span["source_id"], span["start"], span["end"]) for span in spans])
    )
    long_spans = merged[merged[:, 2] - merged[:, 1] >= method.passage_words]
    source_by_start = {
        start: source for source, start, _ in reversed(long_spans.tolist())
    }
    return (
        (start, end, source_by_start[start])
        for start, end in merge_intervals(long_spans[:, 1:]).tolist()
    )


def _remove_passages(
    text: str, spans: list[dict], method: CompactWindows
) -> tuple[str, int, list]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    word_bounds = find_true_runs(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )
    segments = []
    removed_words = 0
    passages = []
    position = 0
    for start_word, end_word, source_id in _merge_spans(spans, method):
        start = int(word_bounds[start_word, 0])
        end = int(word_bounds[end_word - 1, 1])
        segments.append(text[position:start])
        passages.append((start, end, source_id))
        removed_words = removed_words + end_word - start_word
        position = end
    return "".join(segments) + text[position:], removed_words, passages
