"""Test URL rules on handwritten cases and the URL classifier on held-out examples."""

import random

import pytest

from hirelake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.support import create_df, collect_sorted_tuples

EXAMPLES_SCHEMA = "url string, blocked boolean"


def make_examples(seed, count):
    """Yield labelled URLs, where blocked ones have a spam keyword in the host or the path."""
    rng = random.Random(seed)
    for _ in range(count):
        host, path = ("".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(2))
        keyword_location = rng.choice(["host", "path", None, None, None])
        host += rng.choice(["casino", "-pills"]) if keyword_location == "host" else ""
        path += rng.choice(["/warez", "-crack"]) if keyword_location == "path" else ""
        yield f"https://{host}.example/{path}?id=1", keyword_location is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_examples(1, 400),
        *make_examples(1, 50),
        (None, True),
        ("https://a.example/", None),
    ]
    return train_url_model(create_df(spark, rows, EXAMPLES_SCHEMA), max_per_class=150)


def test_classifier_accuracy_on_held_out_urls(spark, model):
    classified = classify_urls(
        create_df(spark, make_examples(2, 300), EXAMPLES_SCHEMA), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in classified) >= 294


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "a.net", "/en/"),
        UrlRule(ALLOW, "x"),
        UrlRule(BLOCK, "x"),
    ]
    expected = [
        ("HTTP://WWW.A.NET/en/É?q#f", "www.a.net", "/en/É", "a.net/en/", ALLOW),
        ("http://a.net/EN/", "a.net", "/EN/", "net/", BLOCK),
        ("http://Éa.net/en/\n", "Éa.net", "/en/\n", "net/", BLOCK),
        ("http://a.net?to=http://b.net/", "a.net", "", None, ALLOW),
        ("://planet/#/en/", "planet", "/", None, ALLOW),
        ("a://x/", "x", "/", "x/", BLOCK),
        *((url, "", "", None, ALLOW) for url in ("a.net/en/", "", None)),
    ]
    pages = create_df(spark, [row[:1] for row in expected], "url string")
    classified = classify_urls(pages, UrlModel(), rules)
    assert collect_sorted_tuples(
        classified, "url", "host", "path", "rule", "verdict"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    urls = [None, None, "https://casino-pills.example/" + "x" * 200_000]
    schema = "url string, host int, features int, grams int, prediction int"
    pages = create_df(spark, [(url, 1, 2, 3, 4) for url in urls], schema)
    actual = collect_sorted_tuples(
        classify_urls(pages, model),
        "host",
        "verdict",
        "features",
        "grams",
        "prediction",
    )
    assert actual == [
        *[("", ALLOW, 2, 3, 4)] * 2,
        ("casino-pills.example", BLOCK, 2, 3, 4),
    ]
    assert classify_urls(pages.limit(0), model).collect() == []


@pytest.mark.parametrize(("rows", "score"), [([], 0.0), ([("a://b/", True)], 1.0)])
def test_empty_or_single_class_training_data_yields_constant_model(spark, rows, score):
    assert train_url_model(create_df(spark, rows, EXAMPLES_SCHEMA)) == UrlModel(
        score=score
    )
