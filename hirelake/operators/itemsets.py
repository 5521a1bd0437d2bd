"""Item co-occurrence counts and frequent itemset mining.

A basket is a row of ``group``, ``items`` (sorted and distinct) and ``weight``, the number of
input rows that have exactly these items. Itemsets are extended one item at a time, and identical
baskets are merged after each step. The cost therefore scales with the number of distinct item
combinations rather than the row count, and work is partitioned by combination rather than group.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows, staged


def aggregate_baskets(
    df: DataFrame, group: Column | str, items: Column | str
) -> DataFrame:
    """Build one weighted basket per group and distinct item array, checkpointed for reuse."""
    return checkpoint_rows(
        df.groupBy(group, items).count().toDF("group", "items", "weight")
    )


def _with_empty_itemset(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("chosen", expr("CAST(array() AS array<string>)"))


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend the ``chosen`` itemset with each item in turn, leaving the later items in ``items``."""
    return (
        baskets.selectExpr(
            "*", "posexplode(slice(items, 1, size(items))) AS (place, item)"
        )
        .groupBy(
            "group",
            expr("array_append(chosen, item) AS chosen"),
            expr("slice(items, place + 2, size(items)) AS items"),
        )
        .agg(expr("sum(weight) AS weight"))
    )


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences (``together``) and per-item totals for pairs ``item_a`` < ``item_b``."""
    item_suffixes = _extend_itemsets(_with_empty_itemset(baskets))
    pairs = (
        item_suffixes.selectExpr(
            "group", "chosen[0] AS item_a", "explode(items) AS item_b", "weight"
        )
        .groupBy("group", "item_a", "item_b")
        .agg(expr("sum(weight) AS together"))
    )
    item_counts = broadcast_if_small(
        baskets.selectExpr("group", "explode(items) AS item", "weight")
        .groupBy("group", "item")
        .agg(F.sum("weight"))
    )
    for side in "ab":
        side_counts = item_counts.toDF("group", f"item_{side}", f"count_{side}")
        pairs = pairs.join(side_counts, ["group", f"item_{side}"])
    return pairs


def find_frequent_itemsets(baskets: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return every itemset (``chosen``) whose ``set_weight`` meets its group's ``min_weight``.

    Only frequent itemsets are extended, and the search ends when none can be extended further.
    """
    thresholds = broadcast_if_small(thresholds)
    frontier = _with_empty_itemset(baskets)
    results = []
    while not (results and frontier.isEmpty()):
        candidates = _extend_itemsets(frontier)
        frequent = (
            candidates.groupBy("group", "chosen")
            .agg(expr("sum(weight) AS set_weight"))
            .join(thresholds, "group")
            .filter("set_weight >= min_weight")
        )
        results.append(staged(candidates.join(frequent, ["group", "chosen"])))
        frontier = results[-1].filter("size(items) > 0")
    return reduce(DataFrame.unionByName, results).drop("items", "weight").distinct()
