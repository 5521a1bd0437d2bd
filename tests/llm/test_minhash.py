"""Test MinHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hirelake.llm import minhash
from hirelake.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hirelake.llm.shingles import shingle_hashes, shingle_set
from hirelake.llm.tiles import overlapping_tiles
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    reference_components,
    reference_shingles,
    replace_words,
    make_words,
)
from tests.support import assert_same_rows, create_df


def reference_groups(texts, shingle_size):
    shingle_sets = [set(reference_shingles(text, shingle_size)) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in reference_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base_words = make_words(100, 0)
    chain_words = make_words(400, 1)
    boundary_words = make_words(11, 2)
    variants = [
        replace_words(
            base_words, *rng.sample(range(100), rng.randrange(9)), mark=f"v{i}"
        )
        for i in range(400)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    long_doc = make_words(20_000, 3)
    corpus = [
        *variants,
        *chain,
        boundary_words,
        boundary_words[:9],
        boundary_words[:7],
        long_doc,
        replace_words(long_doc, 5, 9_000),
    ]
    corpus = [
        *map(" ".join, corpus),
        None,
        "",
        "",
        " \n",
        "one",
        "ONE\n",
        "É",
        "é",
        "a b",
        "a b",
    ]
    rng.shuffle(corpus)
    return corpus


def test_groups_match_brute_force(spark, texts):
    actual = find_near_duplicate_groups(
        documents(spark, texts), MinMaxHash(shingle_words=2)
    )
    assert_same_rows(actual, reference_groups(texts, 2))


def test_second_pass_finds_pairs_missed_by_first_pass(spark, texts, monkeypatch):
    monkeypatch.setattr(
        minhash, "overlapping_tiles", lambda *args: overlapping_tiles(*args).limit(0)
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)), reference_groups(texts, 5)
    )


def test_min_and_max_hash_collision_rates_match_jaccard_similarity():
    compute_signature = MinMaxHash().signer()
    collision_rates = []
    for seed in range(100):
        words = make_words(200, seed)
        left, right = (
            shingle_set(" ".join(part).encode(), 1)
            for part in (words[:160], words[40:])
        )
        collision_rates.append(
            (compute_signature(left) == compute_signature(right))
            .reshape(2, -1)
            .mean(axis=1)
        )
    assert np.mean(collision_rates, axis=0) == pytest.approx([0.6, 0.6], abs=0.015)


def test_shingling_multi_megabyte_text_preserves_word_boundaries():
    hashes = shingle_hashes(b"seven letters " * 300_000, 2)
    assert (len(hashes), len(set(hashes.tolist()))) == (599_999, 2)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (3, "c"),
        (None, "a b"),
        (4, None),
    ]
    docs = create_df(
        spark, [(*row, "k", 7) for row in rows], f"{DOCS_SCHEMA}, kept string, id int"
    )
    retained_rows = [(1, "a b"), (3, "c"), (None, "a b"), (4, None)]
    expected = [
        {"doc_id": doc_id, "text": text, "kept": "k", "id": 7}
        for doc_id, text in retained_rows
    ]
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
