"""Test compact windows and passage deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hirelake.llm.passages import CHUNK_SIZE, remove_repeated_passages
from hirelake.llm.windows import (
    generate_compact_windows,
    count_distinct_per_window,
    similar_window_mask,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_key,
    documents,
    reference_shingles,
    replace_words,
    make_words,
)
from tests.support import assert_same_rows, create_df

SMALL_INTS = st.integers(0, 6)


@given(
    st.lists(st.lists(SMALL_INTS, max_size=30), min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_compact_windows_yield_each_window_argmin_once(sequences, width):
    values = [value for sequence in sequences for value in sequence]
    offsets = np.cumsum([0, *map(len, sequences)])
    levels = generate_compact_windows(np.array(values, np.uint64) << 32, offsets, width)
    actual = [
        (s, a)
        for level in levels
        for a, lo, hi in zip(*level)
        for s in range(lo, hi + 1)
    ]
    starts = [
        s
        for low, high in zip(offsets, offsets[1:])
        for s in range(low, high - width + 1)
    ]
    assert sorted(actual) == [(s, s + np.argmin(values[s : s + width])) for s in starts]


@given(st.lists(SMALL_INTS, min_size=5, max_size=40), st.integers(1, 5))
def test_counts_distinct_items_per_window(items, width):
    expected = [len(set(items[i : i + width])) for i in range(len(items) - width + 1)]
    assert count_distinct_per_window(np.array(items), width).tolist() == expected


@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS), min_size=6, max_size=40))
def test_similar_window_mask_applies_jaccard_threshold(pairs):
    left_items, right_items = zip(*pairs)
    window_sets = [
        (set(left_items[i : i + 6]), set(right_items[i : i + 6]))
        for i in range(len(left_items) - 5)
    ]
    expected = [
        100 * len(left & right) >= 60 * len(left | right) for left, right in window_sets
    ]
    assert (
        similar_window_mask(np.array(left_items), np.array(right_items), 6, 60).tolist()
        == expected
    )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = make_words(80, "passage")
    long_doc = make_words(3 * CHUNK_SIZE, "long")
    prefixes, suffixes = (
        [make_words(30, f"{side}{n}") for n in range(8)] for side in "ba"
    )
    inserts = [
        passage,
        passage,
        [word.upper() for word in passage[10:60]],
        passage[10:59],
        replace_words(passage, 40),
        passage[:30] + passage[31:],
        make_words(60, "own") * 2,
        long_doc[CHUNK_SIZE - 20 : CHUNK_SIZE + 40],
    ]
    texts = [
        " ".join(prefix + insert + suffix)
        for prefix, insert, suffix in zip(prefixes, inserts, suffixes)
    ]
    texts += [
        "é\n" + " ".join(long_doc),
        "\t".join(long_doc) + " ü",
        "la " * 300,
        "la " * 60,
    ]
    actual = collect_by_key(remove_repeated_passages(documents(spark, texts)))

    removed_counts = [actual[doc_id]["removed_words"] for doc_id in range(len(texts))]
    assert removed_counts == [0, 80, 50, 0, 80, 79, 0, 0, 60, 3 * CHUNK_SIZE, 0, 60]
    for doc_id in (1, 2, 4, 5):
        assert (
            actual[doc_id]["text"]
            == f"{' '.join(prefixes[doc_id])}  {' '.join(suffixes[doc_id])}"
        )
        (span,) = actual[doc_id]["passages"]
        assert texts[doc_id][span["start"] : span["end"]] == " ".join(inserts[doc_id])
        assert span["source_id"] == 0
    assert all(actual[doc_id]["text"] == texts[doc_id] for doc_id in (0, 3, 6, 7, 10))
    assert actual[9]["text"] == " ü"


def test_finds_all_exact_duplicates_despite_earlier_partial_matches(spark):
    rng = random.Random(1)
    base_words = make_words(400, "stock")
    # These documents contain the first occurrence of every base shingle, but no full passage.
    texts = [
        base_words[start : start + 30] + make_words(30, start)
        for start in range(0, 400, 3)
    ]
    for i in range(60):
        start, length = rng.randrange(330), rng.randrange(35, 70)
        prefix = make_words(9, f"a{i}")
        suffix = make_words(9, f"b{i}")
        texts.append(prefix + base_words[start : start + length] + suffix)
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )

    seen, duplicate_count = set(), 0
    for i, text in enumerate(texts):
        windows = set(reference_shingles(" ".join(text), 50))
        duplicate_words = {word for window in windows & seen for word in window}
        assert (
            duplicate_words
            <= set(text) - set(actual[i]["text"].split())
            <= set(base_words)
        )
        seen, duplicate_count = seen | windows, duplicate_count + bool(duplicate_words)
    assert duplicate_count > 10


def reference_near_duplicate_words(texts):
    """Yield each text's words in windows similar to an earlier one with equal boundary shingles."""
    seen_windows = []
    for text in texts:
        shingles = reference_shingles(" ".join(text), 5)
        runs = [shingles[i : i + 46] for i in range(len(shingles) - 45)]
        windows = [((run[0], run[-1]), set(run)) for run in runs]
        yield {
            word
            for i, (ends, current) in enumerate(windows)
            if any(
                ends == prev_ends and 5 * len(current & prev) >= 4 * len(current | prev)
                for prev_ends, prev in seen_windows
            )
            for word in text[i : i + 50]
        }
        seen_windows += windows


@pytest.mark.parametrize("in_tiles", [False, True])
def test_finds_near_duplicates_despite_earlier_partial_matches(
    spark, monkeypatch, in_tiles
):
    if in_tiles:
        monkeypatch.setattr("hirelake.llm.peers._PART_PEERS", 3)
    rng = random.Random(2)
    base_words = make_words(400, "stock")
    texts = [
        base_words[start : start + 30] + make_words(30, start)
        for start in range(0, 400, 3)
    ]
    source_id = len(texts)
    texts += [base_words[100:180], replace_words(base_words[100:180], 40)]
    for i in range(30):
        start = rng.randrange(320)
        texts.append(
            replace_words(
                base_words[start : start + 80], rng.randrange(80), mark=f"x{i}-"
            )
        )
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )

    assert not any(actual[i]["removed_words"] for i in range(source_id + 1))
    assert actual[source_id + 1]["removed_words"] == 80
    assert [span["source_id"] for span in actual[source_id + 1]["passages"]] == [
        source_id
    ]
    for i, duplicate_words in enumerate(reference_near_duplicate_words(texts)):
        assert not duplicate_words & set(actual[i]["text"].split())


def test_finds_chained_near_duplicates(spark):
    original = make_words(70, "drift")
    texts = [original, replace_words(original, 30), replace_words(original, 30, 36)]
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )
    assert [actual[doc_id]["removed_words"] for doc_id in range(3)] == [0, 70, 70]


def test_recall_is_high_for_minimum_length_near_duplicates(spark):
    texts = []
    for i in range(1000):
        passage = make_words(50, f"short{i}")
        texts += [passage, replace_words(passage, 5 + i % 40)]
    actual = remove_repeated_passages(documents(spark, map(" ".join, texts)))
    assert actual.filter("doc_id % 2 = 1 AND removed_words = 50").count() >= 993


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = " ".join(make_words(60, 1))
    schema = (
        f"{DOCS_SCHEMA}, spans string, passages string, record string, start string"
    )
    rows = [(1, text), (1, text), (2, text), (2, "a"), (None, text), (3, None), (4, "")]
    docs = create_df(spark, [(*row, "s", "p", "r", None) for row in rows], schema)

    default_fields = {
        "spans": "s",
        "record": "r",
        "start": None,
        "removed_words": 0,
        "passages": [],
    }
    removal_fields = {
        "removed_words": 60,
        "passages": [{"start": 0, "end": len(text), "source_id": 1}],
    }
    unchanged_rows = [
        {"doc_id": doc_id, "text": text, **default_fields}
        for doc_id, text in [rows[0], *rows[4:]]
    ]
    expected = [
        *unchanged_rows,
        {"doc_id": 2, "text": "", **default_fields, **removal_fields},
    ]
    assert_same_rows(remove_repeated_passages(docs), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
