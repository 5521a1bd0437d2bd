"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, pmod
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hirelake.functions.expressions import evaluate_once, unique_column_name

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 512


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def make_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF. ``func`` must produce one value per row, in batches of any size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)

    return arrow_udf(apply, from_arrow_type(return_type))


def make_row_udf(
    func: Callable[[object], object], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``make_batch_udf`` for work that is vectorized within a row, such as over its words."""

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                values = batch.slice(start, _ROWS_PER_BATCH)
                yield pa.array([func(value.as_py()) for value in values], return_type)

    return make_batch_udf(compute_batches, return_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of an expensive struct as columns, replacing any with the same names.

    The struct is computed once, even if later filters or joins read its fields.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, evaluate_once(struct_col))
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Regroup non-null texts into batches of up to ``max_bytes`` bytes."""
    pending = []
    for batch in batches:
        texts = pa.concat_arrays([*pending, batch]) if pending else batch
        # Include each row's offset so empty texts also count towards the limit.
        sizes = pc.binary_length(texts).to_numpy() + 8
        chunks = [texts[row_slice] for row_slice in slice_by_size(sizes, max_bytes)]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Concatenate batches until each has at least ``min_rows`` rows; the last may be smaller."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of equal keys in a non-empty batch, using null-safe equality."""
    is_boundary = np.zeros(batch.num_rows - 1, bool)
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        null_mismatch = pc.xor(previous.is_null(), current.is_null())
        key_changed = pc.coalesce(pc.not_equal(previous, current), null_mismatch)
        is_boundary |= key_changed.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [batch.num_rows]])


def iter_group_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Iterate over the slices between consecutive offsets."""
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    output_schema: pa.Schema,
    order: Sequence[Column | str] = (),
    turn: Column | None = None,
) -> DataFrame:
    """Shuffle by ``keys`` and call ``func`` with batches of complete groups and their offsets.

    Unlike ``applyInArrow``, this has no per-group overhead, so it suits many small groups. The
    caller must ensure that group sizes are bounded. Groups are hash partitioned, or assigned
    round-robin if ``turn`` provides a group index.
    """

    def compute_batches(batches: Batches) -> Batches:
        pending = []
        for batch in rebatch_by_rows(batches, 1):
            batch = pa.concat_batches([*pending, batch])
            offsets = group_offsets(batch, keys)[:-1]
            if offsets[-1]:
                yield func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield func(batch, np.array([0, batch.num_rows]))

    if turn is None:
        df = df.repartition(*keys)
    else:
        num_partitions = get_shuffle_partitions(df)
        df = df.repartitionById(
            num_partitions, pmod(turn, lit(num_partitions)).cast("int")
        )
    sorted_df = df.sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(compute_batches, from_arrow_schema(output_schema))


def records_to_batch(records: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty sequence of tuples to a record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))
