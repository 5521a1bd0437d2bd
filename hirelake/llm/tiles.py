"""Compare hash bucket members in bounded-size tiles, without materializing candidate pairs.

Buckets use the ``find_later_occurrences`` schema: ``key``, ``id`` and ``first_id``. *Items* have
an ``id``, a ``load`` (the block capacity they use), and the columns to compare. Near-duplicates
share most of their buckets, so buckets with the same *leader* are merged into one group and an
item is shuffled once per group instead of once per bucket.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.llm.groups import with_group_aggregates
from hirelake.operators.skew import salted_join
from hirelake.session import Stage

BLOCK_LOAD = 2**20
TILE_KEY = ["leader", "low", "high"]
_COLUMNS_PER_BATCH = 4096


def with_first_members(buckets: DataFrame) -> DataFrame:
    """Add a row for each bucket's first member, duplicated once per other member."""
    return buckets.select(
        "key", explode(array("id", "first_id")).alias("id"), "first_id"
    )


def overlapping_tiles(buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Build tiles for a linear-time first pass, assigning each group member to at most two blocks.

    The blocks overlap at random, which connects a group of near-duplicates of any size.
    """
    members = (
        with_first_members(buckets).selectExpr("first_id AS leader", "id").distinct()
    )
    members = members.join(items.select("id", _capped_load()), "id")
    total_load = F.sum("load")
    num_blocks = (
        when(total_load <= BLOCK_LOAD, 1)
        .otherwise(_block_count(2 * total_load))
        .alias("blocks")
    )
    block_ids = array_distinct(
        array(*(_block_id(col("blocks"), seed) for seed in (0, 1)))
    )
    tiles = transform(block_ids, lambda block: _build_tile(block, block))
    grouped = with_group_aggregates(members, "leader", "id", num_blocks)
    return _explode_tiles(grouped.select("leader", "id", tiles.alias("tiles")), items)


def build_comparison_tiles(
    buckets: DataFrame, items: DataFrame, stage: Stage
) -> DataFrame:
    """Build tiles covering every pair of items that share a bucket but differ in ``label``.

    A bucket's leader is its most frequent label. Items with that label need no comparison with
    each other, so a tile pairs a block of the remaining items, ``low``, with itself or a later
    block, ``high``. A row's ``block`` is one of the two. Within a group, each pair is compared in
    exactly one tile.
    """
    members = stage(_find_mixed_label_buckets(buckets, items, stage))
    has_leader_label = col("label") == col("leader")
    grouped = with_group_aggregates(
        members,
        "leader",
        "id",
        (F.sum("load") > BLOCK_LOAD).alias("is_split"),
        _block_count(F.sum(when(has_leader_label, col("load")))).alias("inner"),
        _block_count(F.sum(when(~has_leader_label, col("load")))).alias("outer"),
    )
    num_inner = when(col("is_split"), col("inner"))
    num_outer = col("outer")
    block = col("block")
    block_expr = coalesce(
        when(has_leader_label, num_outer + _block_id(num_inner)), _block_id(num_outer)
    )
    num_tiles = when(block < num_outer, num_outer + zeroifnull(num_inner)).otherwise(
        num_outer
    )
    tiles = transform(
        sequence(lit(0), num_tiles - 1),
        lambda other: _build_tile(block, other, num_outer),
    )
    leaders = members.groupBy("id").agg(collect_list("leader").alias("leaders"))
    assignments = grouped.withColumn("block", block_expr).select(
        "leader", "id", block, tiles.alias("tiles")
    )
    return _explode_tiles(assignments, items.join(leaders, "id", "left"))


def count_pairwise_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Each array must be free of duplicates.

    Only items found in at least two arrays are counted, so the diagonal is not meaningful.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
    items = np.concatenate(sets)
    order = items.argsort()
    is_duplicate = np.zeros(len(items) + 1, bool)
    is_duplicate[1:-1] = items[order[1:]] == items[order[:-1]]
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_mixed_label_buckets(
    buckets: DataFrame, items: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``leader``, ``id``, ``label`` and ``load`` for members of mixed-label buckets."""
    first_members = buckets.selectExpr("key", "first_id AS id").distinct()
    members = buckets.select("key", "id").union(first_members)
    members = stage(members.join(items.select("id", "label", _capped_load()), "id"))
    leaders = (
        members.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.min(struct(-col("count"), "label")).alias("top"),
            count("*").alias("labels"),
        )
        .filter("labels > 1")
        .selectExpr("key", "top.label AS leader")
    )
    return salted_join(members, leaders, ["key"], ["id"]).drop("key").distinct()


def _capped_load() -> Column:
    # Cap the load so that a block averages four items even when they are very large.
    return least("load", lit(BLOCK_LOAD // 4)).alias("load")


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


def _block_id(num_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("leader", "id", lit(seed)), num_blocks)


def _build_tile(
    block_a: Column, block_b: Column, num_low_blocks: Column | int = 0
) -> Column:
    """Build a tile struct. Consecutive ``turn`` values spread a group's full tiles across tasks."""
    low = least(block_a, block_b)
    high = greatest(block_a, block_b)
    partition_key = F.hash("leader") + high * num_low_blocks + low
    return struct(low.alias("low"), high.alias("high"), partition_key.alias("turn"))


def _explode_tiles(assignments: DataFrame, items: DataFrame) -> DataFrame:
    return (
        assignments.join(items.drop("load"), "id")
        .select("*", inline("tiles"))
        .drop("tiles")
    )
