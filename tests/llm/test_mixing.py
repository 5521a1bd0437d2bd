"""Test Poisson resampling: exact quantiles and source proportions on a large synthetic corpus."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col, lit

from hirelake.llm import mixing
from hirelake.llm.mixing import mix_sources, poisson_quantile
from tests.support import evaluate_expression, get_executed_plan, create_df, settings


def reference_quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 10 THEN 'tiny' WHEN id < 2000 THEN 'long' ELSE 'hot' END AS source",
        "IF(source = 'long', 'abcd', 'a') AS text",
    )


def test_quantiles_are_exact_for_small_and_large_means(spark):
    cases = list(
        product([0, 1e-6, 0.3, 1, 7.5, 90, 5000], [1e-9, 0.1, 0.5, 0.93, 0.999999])
    )
    quantile = poisson_quantile(col("mean"), col("chance"))
    actual = evaluate_expression(spark, quantile, cases, "mean double, chance double")
    assert actual == [reference_quantile(*case) for case in cases]


def test_mix_matches_target_weights_and_shuffles_deterministically(spark, docs):
    weights = {"hot": 2, "long": 5, "tiny": 3, "absent": 9}
    mixed_df = mix_sources(docs, weights, epochs=2)
    rows, proportions = mixed_df.collect(), Counter()
    for row in rows:
        proportions[row.source] += len(row.text) / (2 * 25_970)
    assert proportions == pytest.approx(
        {"hot": 0.2, "long": 0.5, "tiny": 0.3}, abs=0.02
    )

    copy_counts = Counter(row.doc_id for row in rows)
    expected_copies = sorted(
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    )
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected_copies
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert {row.source for row in rows[:50]} == set(proportions)
    assert "Python" not in get_executed_plan(mixed_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5), weights, epochs=2).collect() == rows


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    actual = dict(
        mix_sources(docs).select("source", "target_weight").distinct().collect()
    )
    sqrt_sizes = {"hot": 18_000**0.5, "long": 7960**0.5, "tiny": 10**0.5}
    assert actual == pytest.approx(
        {name: sqrt_sizes[name] / sum(sqrt_sizes.values()) for name in sqrt_sizes}
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        *[(2, "x" * 100_000, "a")] * 2,
        (3, "b", "unnamed"),
    ]
    schema = "doc_id bigint, text string, source string, rate string, draw string"
    docs = create_df(spark, [(*row, "r", "d") for row in rows], schema)
    mixed_rows = mix_sources(docs, {None: 1, "a": 3}, epochs=16, size=lit(1)).collect()

    assert {(*row[:3], row.draw, row.rate) for row in mixed_rows} == {
        (*row, "d", 20) for row in rows[:4]
    }
    assert set(
        Counter(row["copy"] for row in mixed_rows if row.doc_id == 2).values()
    ) == {2}
    assert (
        mix_sources(docs.limit(0)).collect()
        == mix_sources(docs, {"absent": 1}).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"a": -1})
