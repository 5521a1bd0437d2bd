"""Filter pages by URL using explicit rules, with a trained classifier as the fallback.

The model is a logistic regression on hashed character n-grams of the host and of the path.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from hirelake.functions.expressions import let, unique_column_name
from hirelake.session import staging

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**16
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A fitted regression, or a constant ``score`` if training had fewer than two classes."""

    regression: LogisticRegressionModel | None = None
    score: float = 0.0


def extract_host(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or '' if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_url_model(examples: DataFrame, max_per_class: int = 50_000) -> UrlModel:
    """Fit the model on the ``url`` and ``blocked`` columns, using balanced class weights.

    Duplicates and rows with nulls are dropped. Each class is limited to the ``max_per_class``
    URLs with the lowest hashes. With only one class, the model always predicts that class; with
    no examples, it allows every URL.
    """
    examples = (
        examples.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    allowed, blocked = (
        examples.filter(condition).orderBy(xxhash64("url"), "url").limit(max_per_class)
        for condition in ("NOT blocked", "blocked")
    )
    with staging(examples.sparkSession) as stage:
        sample = stage(allowed.union(blocked))
        counts = dict(sample.groupBy("blocked").count().collect())
        if len(counts) < 2:
            return UrlModel(score=float(True in counts))
        weight = when(col("blocked"), counts[False] / counts[True]).otherwise(1.0)
        sample = sample.withColumns(
            {"label": col("blocked").cast("double"), "weight": weight}
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=0.002,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        return UrlModel(estimator.fit(_with_features(sample, "features")))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.8,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the URL is blocked when its model score exceeds ``threshold``. A URL unlike any
    training example scores about 0.5.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified
    independently and duplicates are preserved. Existing columns with any of the five output names
    are overwritten; all others pass through.
    """
    host, path = col("host"), col("path")
    rule_matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        _with_score(pages, model)
        .withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumns(
            {"rule": best_match[0], "verdict": coalesce(best_match[1], prediction)}
        )
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _char_ngrams(text: Column, prefix: str) -> Column:
    """Return n-grams with boundary markers, prefixed to separate host and path features."""

    def extract_ngrams(padded: Column) -> Column:
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in NGRAM_LENGTHS)
        return concat(*(regexp_extract_all(padded, pattern) for pattern in patterns))

    ngrams = let(concat(lit("^"), text, lit("$")), extract_ngrams)
    return transform(ngrams, lambda ngram: concat(lit(prefix), ngram))


def _with_features(df: DataFrame, output_col: str) -> DataFrame:
    ngrams_col = unique_column_name(df, "grams")
    ngrams = concat(
        _char_ngrams(extract_host("url"), "h"),
        _char_ngrams(lower(extract_path("url")), "p"),
    )
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn(ngrams_col, ngrams)).drop(ngrams_col)


def _with_score(df: DataFrame, model: UrlModel) -> DataFrame:
    if model.regression is None:
        return df.withColumn("block_score", lit(model.score))
    features_col = unique_column_name(df, "features")
    probability_col = unique_column_name(df, "chances")
    regression = (
        model.regression.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
    )
    regression.setPredictionCol("").setRawPredictionCol("")
    scored_df = regression.transform(_with_features(df, features_col))
    score = vector_to_array(col(probability_col))[1]
    return scored_df.withColumn("block_score", score).drop(
        features_col, probability_col
    )
