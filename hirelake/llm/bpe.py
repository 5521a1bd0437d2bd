"""Byte-pair encoding and decoding with a ``tokenizer.json`` vocabulary.

A short word is held as a contiguous array of parts beside an array of the ranks of adjacent
parts. A merge scans the ranks for their minimum, deletes that boundary and refreshes the two
neighbouring ranks. Words with equally many parts form one matrix and take each step together.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from hirelake.llm.batches import (
    make_batch_udf,
    rebatch_by_bytes,
    lengths_to_offsets,
    slice_by_size,
    sanitize_text,
    with_struct_fields,
)
from hirelake.llm.vocabulary import (
    ADDED_TOKEN_MARKER,
    BYTE_ALPHABET,
    PreTokenizer,
    concatenate_by_list,
    read_tokenizer_definition,
)

# Scanning is quadratic in a word's bytes, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 64
BATCH_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 2**15
_ITEMS_PER_BATCH = 2**18
_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _TOKEN_IDS_TYPE), ("decoded", pa.string())])


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the whole text's tokens, without begin or end tokens.

    The strings of added tokens become those tokens. A null or empty text has no tokens. Rows are
    encoded on their own, so repeated rows stay; a column named ``token_ids`` is replaced, and all
    others pass through. Of equally ranked merges the leftmost goes first.
    """
    definition = _broadcast_tokenizer_definition(docs, vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(definition.value).encode(batches)

    return docs.withColumn(
        "token_ids",
        make_batch_udf(encode_batches, _TOKEN_IDS_TYPE)(sanitize_text(text)),
    )


def decode(docs: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text of the ids, added tokens included.

    A vocabulary that names no decoder gives its tokens, joined by spaces. Null and unknown ids
    are skipped, and a null list gives an empty text. Other columns are treated as in ``encode``.
    """
    definition = _broadcast_tokenizer_definition(docs, vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(definition.value)
        for lists in batches:
            for part in slice_by_size(
                pc.list_value_length(lists).to_numpy(), _ITEMS_PER_BATCH
            ):
                yield decoder.decode(lists[part])

    ids = coalesce(token_ids, array().cast("array<int>"))
    return docs.withColumn("decoded", make_batch_udf(decode_batches, pa.string())(ids))


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``encode`` and then ``decode`` in one pass, to see what a vocabulary keeps of the texts."""
    definition = _broadcast_tokenizer_definition(docs, vocabulary)

    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(definition.value)
        for ids in Encoder(definition.value).encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], _ROUND_TRIP_TYPE.names
            )

    record = make_batch_udf(both_ways, _ROUND_TRIP_TYPE)(sanitize_text(text))
    return with_struct_fields(docs, record, _ROUND_TRIP_TYPE.names)


def _broadcast_tokenizer_definition(docs: DataFrame, path: str) -> Broadcast:
    """The file's size doesn't depend on the corpus, and executors need no copy of it."""
    return docs.sparkSession.sparkContext.broadcast(read_tokenizer_definition(path))


class Encoder:
    """Encodes the batches of one task."""

    def __init__(self, definition: dict):
        model = definition["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._splitter = PreTokenizer(definition)
        self._added = {
            ADDED_TOKEN_MARKER + t["content"].encode(): t["id"]
            for t in definition["added_tokens"]
        }
        self._inner_byte = np.array([ids[letter] for letter in BYTE_ALPHABET], np.int32)
        self._last_byte = np.array(
            [ids[letter + suffix] for letter in BYTE_ALPHABET], np.int32
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self._rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self._pairs = pd.Index(list(self._rank), np.int64)
        self._pair_ranks = np.array([*self._rank.values(), _NO_MERGE], np.int32)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """The ids of all texts, in order."""
        for texts in rebatch_by_bytes(batches, BATCH_BYTES):
            chunks, words = self._splitter.split(texts)
            starts = range(0, len(words.distinct) + 1, _WORDS_PER_BATCH)
            lots = (words.distinct.slice(start, _WORDS_PER_BATCH) for start in starts)
            word_ids = pa.concat_arrays([*map(self._encode_words, lots)])
            chunk_ids = concatenate_by_list(words.lists, word_ids)
            for part in slice_by_size(
                pc.list_value_length(chunks).to_numpy(), _ITEMS_PER_BATCH
            ):
                yield concatenate_by_list(chunks[part], chunk_ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Each word starts as one part per byte, and its tokens overwrite the first of these."""
        sizes = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(sizes)
        data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        parts = self._inner_byte[data]
        parts[offsets[1:] - 1] = self._last_byte[data[offsets[1:] - 1]]
        counts = np.empty_like(sizes)
        is_short = (sizes <= SHORT_WORD_BYTES) & (
            data[offsets[:-1]] != ADDED_TOKEN_MARKER[0]
        )
        for rows, tokens in self._merge_short(
            parts, offsets, np.where(is_short, sizes, 0)
        ):
            counts[rows] = tokens.shape[1]
            parts[offsets[rows, None] + np.arange(tokens.shape[1])] = tokens
        for row in np.flatnonzero(~is_short):
            own = parts[offsets[row] : offsets[row + 1]]
            added = self._added.get(words[row].as_py())
            tokens = self._merge_long(own.tolist()) if added is None else [added]
            counts[row], own[: len(tokens)] = len(tokens), tokens
        is_token = np.arange(len(parts)) < np.repeat(offsets[:-1] + counts, sizes)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), parts[is_token])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_short(
        self, initial: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield words and their tokens as they finish, from most tokens to fewest.

        Every step narrows the matrix by one part; the words with that many bytes then join it.
        """
        widest = sizes.max(initial=1)
        rows = np.empty(0, np.int64)
        parts = np.empty((0, widest), np.int32)
        ranks = np.empty((0, widest - 1), np.int32)
        for width in range(widest, 0, -1):
            joining = np.flatnonzero(sizes == width)
            fresh = initial[offsets[joining, None] + np.arange(width)]
            rows = np.concatenate([rows, joining])
            parts = np.vstack([parts, fresh])
            if width == 1:
                break
            ranks = np.vstack([ranks, self._ranks_of(fresh[:, :-1], fresh[:, 1:])])
            boundary = ranks.argmin(axis=1)
            merges = ranks[np.arange(len(rows)), boundary] != _NO_MERGE
            yield rows[~merges], parts[~merges]
            rows = rows[merges]
            parts, ranks = self._delete_boundary(
                parts[merges], ranks[merges], boundary[merges]
            )
        yield rows, parts

    def _delete_boundary(
        self, parts: np.ndarray, ranks: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the parts on either side of each row's ``boundary``."""
        count, width = parts.shape
        every_row = np.arange(count)
        at = boundary[:, None]
        parts[every_row, boundary + 1] = self._merged[ranks[every_row, boundary]]
        parts = np.where(np.arange(width - 1) < at, parts[:, :-1], parts[:, 1:])
        ranks = np.where(np.arange(width - 2) < at, ranks[:, :-1], ranks[:, 1:])
        for neighbour in (boundary - 1, boundary):
            rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
            left = neighbour[rows]
            ranks[rows, left] = self._ranks_of(parts[rows, left], parts[rows, left + 1])
        return parts, ranks

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        """The same merges in n log n steps, over a linked list of the parts."""
        end = len(parts)
        before = list(range(-1, end))
        after = list(range(1, end + 1))

        def rank_at(left: int) -> int:
            if left < 0 or parts[left] is None or after[left] == end:
                return _NO_MERGE
            return self._rank.get(parts[left] << 32 | parts[after[left]], _NO_MERGE)

        queue = sorted((rank_at(left), left) for left in range(end))
        while queue[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(queue)
            if rank == rank_at(left):
                right = after[left]
                parts[left], parts[right] = int(self._merged[rank]), None
                after[left], before[after[right]] = after[right], left
                for changed in (before[left], left):
                    heapq.heappush(queue, (rank_at(changed), changed))
        return [part for part in parts if part is not None]


class Decoder:
    """Decodes the batches of one task."""

    def __init__(self, definition: dict):
        kind = (definition["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {kind} is not supported")
        self._to_bytes = kind is not None
        spellings = {
            number: (
                bytes(map(BYTE_ALPHABET.index, token))
                if self._to_bytes
                else token.encode()
            )
            for token, number in definition["model"]["vocab"].items()
        }
        for token in definition["added_tokens"]:
            spellings[token["id"]] = token["content"].encode()
        self._spellings = pa.array(
            map(spellings.get, range(max(spellings) + 1)), pa.binary()
        )
        self._is_known = np.append(self._spellings.is_valid(), False)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """One text for each list of ids."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        offsets = lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        is_known = self._is_known[ids.clip(-1, len(self._spellings))]
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._to_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())
