"""Running aggregates over groups that may be too large for one task.

A plain window sorts an entire group in one task. Here each group is split into blocks by its
integer order column. One window runs within each block, and a second window over the block totals
carries the result across blocks. This reads and shuffles the rows twice, so callers that have
already split off the hot keys pass ``in_blocks=False`` for the remaining rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftright, zeroifnull

BLOCK_BITS = 14


def block_id(order: Column | str) -> Column:
    """Return an integer's block ID. Each block spans at most ``2 ** BLOCK_BITS`` distinct values."""
    return shiftright(order, BLOCK_BITS)


def _preceding_rows_window(keys: Sequence[str], order: Column | str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    value: Column | str,
    keys: Sequence[str],
    order: Column | str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    in_blocks: bool,
) -> DataFrame:
    block_keys = [*keys, "block"]
    # Filter up front: the join would push this predicate down to one side only, preventing scan reuse.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in block_keys)
    blocks = rows.withColumn("block", block_id(order)).filter(keys_not_null)
    if not in_blocks:
        within_group = aggregate(value).over(_preceding_rows_window(keys, order))
        return blocks.select(
            *rows.columns, combine(lit(None), within_group).alias(name)
        )
    preceding_block_totals = (
        blocks.groupBy(*block_keys)
        .agg(aggregate(value).alias("total"))
        .select(
            *block_keys,
            aggregate("total")
            .over(_preceding_rows_window(keys, "block"))
            .alias("carry"),
        )
        .filter("carry IS NOT NULL")
    )
    within_block = aggregate(value).over(_preceding_rows_window(block_keys, order))
    return blocks.join(preceding_block_totals, block_keys, "left").select(
        *rows.columns, combine(col("carry"), within_block).alias(name)
    )


def with_earlier_max(
    rows: DataFrame,
    name: str,
    value: Column | str,
    keys: Sequence[str],
    order: Column | str,
    in_blocks: bool = True,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null if there is none.

    ``keys`` must not be null, and ``order`` must be an integer that is unique within a group.
    """
    return _with_preceding_aggregate(
        rows, name, value, keys, order, F.max, greatest, in_blocks
    )


def with_earlier_sum(
    rows: DataFrame,
    name: str,
    value: Column | str,
    keys: Sequence[str],
    order: Column | str,
    in_blocks: bool = True,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows; see ``with_earlier_max``."""

    def add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _with_preceding_aggregate(
        rows, name, value, keys, order, F.sum, add, in_blocks
    )
