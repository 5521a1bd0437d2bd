"""Test near-duplicate embedding detection against brute-force pairwise comparison."""

import math

import numpy as np

from hirelake.llm.embeddings import StableHash, find_near_duplicate_vectors
from tests.llm.support import reference_components
from tests.support import assert_same_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def result(vec_id, n_links, component_id):
    return {
        "vec_id": vec_id,
        "n_links": n_links,
        "component_id": component_id,
        "kept": vec_id == component_id,
    }


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.RandomState(5)

    def make_cluster(count, noise_range):
        return rng.randn(32) + rng.randn(count, 32) * rng.uniform(
            *noise_range, (count, 1)
        )

    angles = np.arange(12)[:, None] * 0.25
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    groups = [
        rng.randn(300, 32),
        make_cluster(40, (0, 0)),
        make_cluster(200, (0, 0.3)),
        arc,
    ]
    vectors = rng.permutation(np.vstack(groups)) * rng.uniform(0.1, 9, (552, 1))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = find_near_duplicate_vectors(
        df, StableHash(projections=12, miss=1e-9, block_vectors=16)
    )
    assert_same_rows(
        actual,
        [
            result(n, adjacency[n].sum(), component_id)
            for n, component_id in components.items()
        ],
    )


def test_multiple_passes_over_hash_tables_match_single_pass(spark):
    rng = np.random.RandomState(6)
    centres = rng.randn(150, 32)
    vectors = np.vstack([centres, centres + 0.25 * rng.randn(150, 32)])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)

    # With so few hash tables, many pairs collide in only one, so skipping any changes the result.
    methods = [StableHash(miss=0.8, tables_at_once=count) for count in (2, 5)]
    multi_pass, single_pass = (
        collect_sorted_tuples(find_near_duplicate_vectors(df, method))
        for method in methods
    )
    assert methods[0].tables == 5 and multi_pass == single_pass
    assert 50 < sum(n_links for _, n_links, *_ in single_pass) < 250


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
        # Cosine similarity is exactly 19/20 for vectors 30 and 31, and just below for 31 and 32.
        (30, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (31, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (32, [19.0, -5.0, -3.0, -2.0, -1.001]),
    ]
    df = spark.createDataFrame(
        [(*row, 1, 2) for row in rows], f"{VECTORS_SCHEMA}, label int, id int"
    )
    linked = [(20, 2, 20), (21, 2, 20), (22, 2, 20), (30, 1, 30), (31, 1, 30)]
    singletons = [(vec_id, 0, vec_id) for vec_id in [*range(12), 23, 24, 32, None]]
    assert_same_rows(
        find_near_duplicate_vectors(df), [result(*row) for row in linked + singletons]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )
