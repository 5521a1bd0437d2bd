"""Format conversations for training using vectorized operations on Arrow buffers.

Each turn has five segments: role start marker, role, role end marker, text and turn end marker.
Cumulative offsets are computed from the segment lengths of a whole batch, and each segment column
is scattered from its Arrow buffer into one preallocated output buffer. No string is built per row.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
)

from hirelake.llm.batches import map_groups, lengths_to_offsets, sanitize_text

ESCAPE = "\\"
TURNS_PER_PART = 1024
_BYTES_PER_BATCH = 2**18
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "part", "n_turns")),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and other special tokens reserved by a model's tokenizer.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string. This prevents content from injecting a fake turn.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in self.controls:
            overlaps_itself = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if len(marker) < 2 or ESCAPE in marker or overlaps_itself:
                raise ValueError(
                    f"{marker!r} cannot be escaped, and so cannot be a control string"
                )

    @property
    def controls(self) -> list[str]:
        """The control strings that must not appear unescaped in content."""
        markers = self.role_start, self.role_end, self.turn_end, *self.reserved
        return [marker.strip() for marker in markers]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        for marker in self.controls:
            text = replace(text, lit(marker), lit(marker[0] + ESCAPE + marker[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns into ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``.

    Conversations are split into parts of ``part_turns`` turn numbers so that a very long one
    cannot overload a task. Concatenating them in ``part`` order gives the full conversation. Each
    loss span holds the ``start`` and ``end`` (exclusive) of a trained role's text, as code point
    offsets within its part.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role and text. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    escaped_df = turns_df.select(
        col("conv_id").cast("long"),
        call_function("div", turn, lit(part_turns)).alias("part"),
        turn.alias("position"),
        template.escape(sanitize_text("role")).alias("header"),
        template.escape(sanitize_text("text")).alias("content"),
        sanitize_text("role").isin(*template.trained_roles).alias("is_trained"),
    )
    return map_groups(
        escaped_df,
        ["conv_id", "part"],
        lambda batch, offsets: _format_batch(batch, offsets, template),
        _FORMATTED_SCHEMA,
        order=["position", "header", "content"],
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        without_prefix = substr(turn, lit(len(template.role_start) + 1))
        fields = split(without_prefix, _quote_regex(template.role_end), 2)
        role, text = (template.unescape(fields[i]) for i in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, _quote_regex(template.turn_end)), ""), parse_turn
    )


def extract_loss_texts(
    formatted: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return template.unescape(substr(formatted, start + 1, end - start))

    return transform(loss_spans, extract_span)


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _format_batch(
    turns: pa.RecordBatch, offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    role_start, role_end, turn_end = (
        pa.repeat(marker, turns.num_rows)
        for marker in (template.role_start, template.role_end, template.turn_end)
    )
    segments = [role_start, turns["header"], role_end, turns["content"], turn_end]
    num_segments, content_index = len(segments), 3

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        for indices, data in _scatter(segment, byte_offsets[i:-1:num_segments]):
            output[indices] = data
    offsets_buffer = pa.array(
        byte_offsets[offsets * num_segments], pa.int32()
    ).buffers()[1]
    formatted = pa.StringArray.from_buffers(len(offsets) - 1, offsets_buffer, buffer)

    is_trained = turns["is_trained"].to_numpy(zero_copy_only=False)
    n_turns = np.diff(offsets)
    part_starts = np.repeat(char_offsets[offsets[:-1] * num_segments], n_turns)
    bounds = [
        (char_offsets[i:-1:num_segments] - part_starts)[is_trained]
        for i in (content_index, content_index + 1)
    ]
    spans = pa.StructArray.from_arrays(bounds, _SPAN_TYPE.names)
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[offsets], spans
    )
    keys = turns.select(["conv_id", "part"]).take(offsets[:-1])
    return pa.record_batch(
        [*keys.columns, n_turns, formatted, loss_spans], _FORMATTED_SCHEMA
    )


def _scatter(
    strings: pa.Array, target_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (output indices, bytes) that place each string at its target offset."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    for start in range(offsets[0], offsets[-1], _BYTES_PER_BATCH):
        end = min(start + _BYTES_PER_BATCH, offsets[-1])
        shifts = np.repeat(
            target_offsets - offsets[:-1], np.diff(offsets.clip(start, end))
        )
        yield shifts + np.arange(start, end), data[start:end]
