"""Test rank-order n-gram language identification against a pure-Python reference."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

from corpus_pipeline import filter_languages
from hirelake.llm.language import (
    DOCUMENT_GRAMS,
    LANGUAGE_GRAMS,
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents
from tests.support import create_df, collect_sorted_tuples

SAMPLES = {
    "de": "Über den Wolken muss die Freiheit wohl grenzenlos sein, und schön ist die Aussicht.",
    "en": "The weather in the north is getting warmer, and the children are playing outside.",
}


def reference_profile(text, size):
    counts = Counter()
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        for n in (1, 2, 3):
            counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles):
    doc_profile = reference_profile(text or "", DOCUMENT_GRAMS)
    scores = {}
    for lang, ngrams in profiles.items():
        ranks = {ngram: rank for rank, ngram in enumerate(ngrams)}
        distances = [
            abs(ranks[g] - n) if g in ranks else LANGUAGE_GRAMS
            for n, g in enumerate(doc_profile)
        ]
        scores[lang] = 1 - sum(distances) / (LANGUAGE_GRAMS * len(doc_profile) or 1)
    return (
        max(sorted(scores.items()), key=lambda item: item[1])
        if doc_profile
        else ("und", 0)
    )


PROFILES = {
    lang: reference_profile(text, LANGUAGE_GRAMS) for lang, text in SAMPLES.items()
}


def test_profiles_use_all_labelled_texts_without_truncation(spark):
    rows = [
        *SAMPLES.items(),
        *(("xx", text) for text in EDGE_CASE_TEXTS),
        (None, "q"),
        ("zz", "42"),
    ]
    edge_case_profile = reference_profile(
        " ".join(filter(None, EDGE_CASE_TEXTS)), LANGUAGE_GRAMS
    )
    actual = learn_profiles(
        create_df(spark, rows, "lang string, text string").repartition(3)
    )
    assert actual == PROFILES | {"xx": edge_case_profile}


def test_predictions_use_out_of_place_distance_and_break_ties_by_name(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34",
        "die schönen Wolken",
        "a " * 40_000 + SAMPLES["de"],
    ]
    profiles = {"twin": PROFILES["en"], **PROFILES}
    actual = collect_by_key(identify_language(documents(spark, texts), profiles))
    for doc_id, text in enumerate(texts):
        lang, score = reference_prediction(text, profiles)
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) == (
            lang,
            pytest.approx(score),
        )


def test_filter_keeps_known_languages_and_preserves_columns(spark):
    rows = [
        ("the warm north", None),
        ("the warm north", "fr"),
        ("Привет", "en"),
        (None, "en"),
    ]
    docs = create_df(
        spark, [(*row, 5) for row in rows], "text string, lang string, prediction int"
    )
    expected = [("the warm north", "en", 5), ("the warm north", "fr", 5)]
    assert collect_sorted_tuples(keep_known_languages(docs, PROFILES)) == expected
    assert keep_known_languages(docs, {}).count() == 3


def test_filter_rejects_unlabelled_language_and_random_text(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = docs.selectExpr("text", "nullif(lang, 'fr') AS lang", "lang AS truth")
    # Generate synthetic noise from random letters.
    rng = random.Random(1)
    noise = [
        ("".join(rng.choices(ascii_lowercase + " " * 5, k=400)),) for _ in range(200)
    ]
    noise = create_df(spark, noise, "text string")
    retained_rows = filter_languages(
        spark, docs.unionByName(noise, allowMissingColumns=True), ""
    ).collect()

    before, after = (
        Counter(row.truth for row in rows) for rows in (docs.collect(), retained_rows)
    )
    # A few texts switch to a labelled language or have too few distinct words to classify.
    assert after.pop("fr", 0) <= 0.03 * before.pop("fr")
    assert after == before


def test_handles_empty_input_and_empty_profiles(spark):
    empty_df = create_df(spark, [], "lang string, text string")
    assert (
        learn_profiles(empty_df) == {}
        and identify_language(empty_df, PROFILES).collect() == []
    )
    docs = create_df(spark, [("words", "clash")], "text string, score string")
    assert collect_sorted_tuples(identify_language(docs, {})) == [("words", 0.0, "und")]
