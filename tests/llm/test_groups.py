"""Test the helpers that handle large groups and data skew."""

import random

from pyspark.sql.functions import least, lit

from hirelake.llm.components import connected_components
from hirelake.llm.groups import find_later_occurrences
from hirelake.llm.tiles import BLOCK_LOAD, TILE_KEY, build_comparison_tiles
from hirelake.session import staging
from tests.llm.support import reference_components
from tests.support import create_df, settings, collect_sorted_tuples


def test_connects_chain_and_star_graphs_across_batches(spark):
    ids = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((ids[61], leaf) for leaf in ids[62:]),
        (ids[0], ids[0]),
    ]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    with settings(spark, small_batch_conf), staging(spark) as stage:
        edges_df = create_df(spark, edges * 2, "id bigint, parent bigint")
        actual = collect_sorted_tuples(
            connected_components(edges_df, stage, links_at_once=40)
        )
    expected = [
        pair for pair in reference_components(ids, edges).items() if pair[0] != pair[1]
    ]
    assert actual == sorted(expected, key=repr)


def test_later_occurrences_reference_first_occurrence_across_partitions(spark):
    df = (
        spark.range(300)
        .selectExpr("IF(id < 200, id % 3, id) AS key", "id")
        .repartition(7)
    )
    expected = [(row_id % 3, row_id, row_id % 3) for row_id in range(3, 200)]
    assert collect_sorted_tuples(find_later_occurrences(df, ["id"])) == sorted(
        expected, key=repr
    )


def test_splits_skewed_bucket_into_small_tiles_without_replicating_dominant_group(
    spark,
):
    buckets = spark.range(1, 5000).selectExpr("7L AS key", "id", "0L AS first_id")
    load = lit(BLOCK_LOAD // 50).alias("load")
    items = spark.range(5000).select("id", least("id", lit(10)).alias("label"), load)
    with staging(spark) as stage:
        sizes = collect_sorted_tuples(
            build_comparison_tiles(buckets, items, stage).groupBy(*TILE_KEY).count(),
            "count",
        )
    assert max(sizes) < (100,) and sum(size for (size,) in sizes) == 4990 + 10 * len(
        sizes
    )
