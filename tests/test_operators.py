"""Test the generic operators against plain Python reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hirelake.operators import sizing
from hirelake.operators.hierarchy import resolve_hierarchy
from hirelake.operators.itemsets import (
    find_frequent_itemsets,
    aggregate_baskets,
    count_item_pairs,
)
from hirelake.operators.latest import join_as_of, latest
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.running import with_earlier_max, with_earlier_sum
from hirelake.operators.skew import lookup_join
from hirelake.sources.inputs import read_input
from hirelake.texts.descriptions import split_sections
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    create_df,
    read_input_rows,
    settings,
)


def test_latest_returns_entire_row_per_key(spark):
    records = [
        ("a", 1, 1, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "no key"),
    ]
    records = create_df(spark, records, "key string, time int, id int, value string")
    latest_df = latest(records, ["key"], ["time", "id"])
    assert {row.key: row.value for row in latest_df.collect()} == {
        "a": None,
        None: "no key",
    }


def test_as_of_join_ignores_future_rows(spark):
    df = create_df(
        spark, [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", 9)], "key string, day int"
    )
    history_df = create_df(
        spark, [("a", 2, "x"), ("a", 5, None)], "key string, day int, value string"
    )
    joined_df = join_as_of(df, history_df, ["key"], "day").orderBy("key", "day")
    assert [row.value for row in joined_df.collect()] == [None, "x", "x", None, None]


@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (with_earlier_sum, sum),
        (with_earlier_max, lambda values: max(values, default=None)),
    ],
)
@pytest.mark.parametrize("options", [{}, {"in_blocks": False}])
def test_running_aggregates_accumulate_across_blocks(spark, operator, plain, options):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, -5, 0, position]))
        for position in rng.sample(range(-100_000, 100_000), 200)
    ]
    df = create_df(spark, rows, "key string, place int, value int")
    result_df = operator(df, "so_far", "value", ["key"], "place", **options)
    assert {row.place: row.so_far for row in result_df.collect()} == {
        position: plain(
            [v for k, pos, v in rows if k == key and pos < position and v is not None]
        )
        for key, position, _ in rows
    }


def test_hierarchy_traversal_stops_at_roots_missing_parents_and_cycles(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 8, 8: 7, 9: 7}
    rows = [(node, parent, {2: "own"}.get(node), 1) for node, parent in parents.items()]
    nodes_df = create_df(spark, rows, "node int, parent int, label string, size bigint")
    resolved = {
        row.node: tuple(row[1:])
        for row in resolve_hierarchy(nodes_df, "label", "size").collect()
    }

    assert [resolved[node] for node in range(1, 6)] == [
        *((1, 0, None, 3), (1, 1, "own", 2), (1, 2, "own", 1)),
        *((4, 0, None, 2), (4, 1, None, 1)),
    ]
    assert {resolved[node][:2] for node in range(6, 10)} == {(None, None)}


def test_deep_hierarchy_is_fully_resolved(spark):
    nodes_df = spark.range(3000).selectExpr(
        "id AS node", "id - 1 AS parent", "1L AS size"
    )
    resolved_df = resolve_hierarchy(nodes_df, total="size")
    assert (
        resolved_df.filter("root = 0 AND depth = node AND size = 3000 - node").count()
        == 3000
    )
    assert sizing.estimate_size_bytes(resolved_df) < 10**9


def test_pair_counts_and_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (group, sorted(rng.sample("abcdef", rng.randrange(6)))) for group in "ggh" * 30
    ]
    itemset_counts = Counter(
        (group, *itemset)
        for group, items in rows
        for size in range(1, len(items) + 1)
        for itemset in combinations(items, size)
    )
    baskets_df = aggregate_baskets(
        create_df(spark, rows, "g string, items array<string>"), "g", "items"
    )

    columns = ["group", "item_a", "item_b", "together", "count_a", "count_b"]
    assert set(count_item_pairs(baskets_df).select(columns).collect()) == {
        (*key, count, itemset_counts[key[0], key[1]], itemset_counts[key[0], key[2]])
        for key, count in itemset_counts.items()
        if len(key) == 3
    }
    min_support = {"g": 4, "h": 2}
    thresholds_df = create_df(
        spark, min_support.items(), "g string, min_weight int"
    ).toDF("group", "min_weight")
    frequent_itemsets = find_frequent_itemsets(baskets_df, thresholds_df).collect()
    assert sorted(
        ((row.group, *row.chosen), row.set_weight) for row in frequent_itemsets
    ) == sorted(
        (key, count)
        for key, count in itemset_counts.items()
        if count >= min_support[key[0]]
    )


@pytest.mark.parametrize("fillers", [0, 5000], ids=["small", "large"])
def test_large_and_small_lexicons_return_same_matches(spark, odd_dir, fillers):
    filler_df = spark.range(fillers).selectExpr(
        "id + 1000", "'stack'", "md5(string(id))", "'x'", "1"
    )
    lexicon = Lexicon(read_input(spark, odd_dir, "lexicon").union(filler_df))
    details_df = read_input(spark, odd_dir, "detail_texts")
    entries = [
        row for row in read_input_rows(odd_dir, "lexicon") if row["kind"] == "stack"
    ]
    entries.sort(key=lambda entry: (entry["priority"], entry["entry_id"]))

    def matches_keyword(keyword, text):
        pattern = rf"(?<![^\W_]|[+#]){re.escape(keyword.lower())}(?![^\W_]|[+#])"
        return keyword and re.search(pattern, (text or "").lower())

    matched_df = lexicon.with_matches(details_df, "found", "stack", "description")
    assert "Exchange" not in get_executed_plan(matched_df)
    for row in matched_df.collect():
        assert [match.entry_id for match in row.found] == [
            entry["entry_id"]
            for entry in entries
            if matches_keyword(entry["keyword"], row.description)
        ]
    assert_same_rows(
        split_sections(details_df, lexicon),
        run_sql_definition(odd_dir, "description_sections"),
    )


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (5000, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch, keys, is_broadcast
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    df = spark.range(5000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = df.join(
            sizing.broadcast_if_small(df.filter(col("id") < keys)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == keys


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    links_df = spark.range(30_000).selectExpr(
        "repeat('https://jobs.example/', 50) || id AS link"
    )
    links_df.write.parquet(str(tmp_path / "links"), compression="zstd")
    links_df = spark.read.parquet(str(tmp_path / "links"))
    assert sizing.estimate_size_bytes(links_df) < 2**20
    joined_df = links_df.limit(1).join(
        sizing.broadcast_if_small(links_df), "link", "left_semi"
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_preserves_rows_and_avoids_partition_skew(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        rows = joined_df.select("value", spark_partition_id().alias("task")).collect()
    assert Counter(row.value for row in rows) == {1: 4000, 2: 1, 4: 1, None: 3998}
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_distinct_values_raises_over_limit_instead_of_truncating(spark):
    assert sizing.distinct_values(spark.range(3), "id", at_most=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 2"):
        sizing.distinct_values(spark.range(3), "id", at_most=2)
