"""Test that signature collision rates approximate weighted Jaccard similarity."""

import re
from collections import Counter
from statistics import mean

import pytest

from hirelake.llm import fingerprints
from hirelake.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    compute_weighted_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    collect_by_key,
    documents,
    make_words,
)
from tests.support import evaluate_expression, get_executed_plan, create_df

# Term frequencies for pairs of texts with a shared vocabulary.
WEIGHTS = [
    ([1] * 30 + [0] * 10, [0] * 10 + [1] * 30),
    ([1] * 20, [4] * 20),
    ([50, 1, 1, 1], [1, 1, 1, 50]),
    ([9, 3, 2, 0, 7], [10, 2, 2, 1, 7]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    texts = [
        " ".join(Counter(dict(zip(make_words(40, trial), counts))).elements())
        for pair in WEIGHTS
        for trial in range(200)
        for counts in pair
    ]
    actual = collect_by_key(compute_weighted_signatures(documents(spark, texts)))
    for case, pair in enumerate(WEIGHTS):
        left_ids = range(400 * case, 400 * (case + 1), 2)
        samples = (
            s
            for n in left_ids
            for s in zip(actual[n]["signature"], actual[n + 1]["signature"])
        )
        similarity = sum(map(min, *pair)) / sum(map(max, *pair))
        assert mean(left == right for left, right in samples) == pytest.approx(
            similarity, abs=0.02
        )


def test_candidate_pruning_does_not_change_signatures(spark, monkeypatch):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(" ".join(make_words(3000, n) * n) for n in range(1, 9))],
    )
    pruned = collect_by_key(compute_weighted_signatures(docs, samples=8))
    monkeypatch.setattr(fingerprints, "_HOPELESS", float("inf"))
    assert collect_by_key(compute_weighted_signatures(docs, samples=8)) == pruned


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, "b A a"),
        (1, "b A a"),
        (None, "a\nb a"),
        (None, "c"),
        (2, None),
        (3, " "),
    ]
    docs = create_df(
        spark,
        [(*row, "t", 1) for row in rows],
        f"{DOCS_SCHEMA}, term string, weight int",
    )
    signatures = compute_weighted_signatures(docs, ["doc_id", "term"], samples=4)
    signature_counts = Counter(tuple(row.signature) for row in signatures.collect())
    assert signatures.columns == ["doc_id", "term", "signature"]
    assert sorted(signature_counts.values()) == [1, 2, 2]
    assert not re.search("Python|Arrow", get_executed_plan(signatures))
    assert compute_weighted_signatures(docs.limit(0), samples=4).collect() == []


def test_fingerprint_encoding_and_similarity_estimate(spark):
    rows = [([-1, 10], [-1, 0])]
    schema = "one array<int>, other array<int>"
    assert evaluate_expression(spark, fingerprint("one"), rows, schema) == [
        "ffffffff0000000a"
    ]
    assert evaluate_expression(
        spark, estimate_similarity("one", "other"), rows, schema
    ) == [0.5]
