"""Tag descriptions with technologies more accurately than a plain lexicon lookup."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    split,
)

from hirelake.functions.expressions import evaluate_once
from hirelake.functions.text import normalize_line_whitespace, tokenize_words
from hirelake.learning.classifier import WordClassifier, add_fallback_example
from hirelake.learning.features import add_prefix, strip_markup
from hirelake.operators.lexicon import Lexicon
from hirelake.session import checkpoint_rows

MIN_TEXTS_PER_SPELLING = 2
MIN_SHARE_PER_SPELLING = 0.5


@dataclass(frozen=True)
class StackTagger:
    """A lexicon extended with learned ``spellings``, plus a ``verifier`` that checks each match.

    The spellings add slang, typos and technologies found only in the labels. The verifier uses
    the rest of the line to filter out false positives, such as the 'R' in 'R&D'.
    """

    spellings: DataFrame
    verifier: WordClassifier

    @classmethod
    def train(cls, labelled_texts: DataFrame, lexicon: Lexicon) -> Self:
        """Train the tagger on rows with ``description`` and ``stack``."""
        texts = checkpoint_rows(
            _select_plain_text(labelled_texts, array_compact("stack").alias("stack"))
        )
        label_spellings = texts.selectExpr("explode(stack) AS label").selectExpr(
            "lower(label)", "label"
        )
        known_spellings = (
            lexicon.of_kind("stack")
            .select("keyword", "label")
            .union(label_spellings)
            .distinct()
        )
        spellings = checkpoint_rows(
            known_spellings.union(_learn_aliases(texts, known_spellings)).distinct()
        )
        examples = _extract_mentions(texts, spellings, "stack").selectExpr(
            "words", "array_contains(stack, technology) AS label"
        )
        verifier = WordClassifier.train(
            add_fallback_example(examples, True), "multinomial", smoothing=0.1
        )
        return cls(spellings, verifier)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.spellings.write.parquet(f"{path}/spellings")
        self.verifier.save(f"{path}/verifier")

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        reader = SparkSession.active().read.schema("keyword string, label string")
        return cls(
            reader.parquet(f"{path}/spellings"), WordClassifier.load(f"{path}/verifier")
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Predict a sorted ``stack`` for each ``fetch_id``."""
        stacks = (
            self.verifier.predict(
                _extract_mentions(
                    _select_plain_text(texts, "fetch_id"), self.spellings, "fetch_id"
                )
            )
            .groupBy("fetch_id")
            .agg(expr("sort_array(collect_set(IF(label, technology, NULL))) AS stack"))
        )
        return (
            texts.select("fetch_id")
            .join(stacks, "fetch_id", "left")
            .selectExpr("fetch_id", "coalesce(stack, array()) AS stack")
        )


def _as_lexicon(spellings: DataFrame) -> Lexicon:
    return Lexicon(
        spellings.selectExpr("*", "0L AS entry_id", "'stack' AS kind", "1 AS priority")
    )


def _select_plain_text(texts: DataFrame, passthrough_col: Column | str) -> DataFrame:
    return texts.select(
        passthrough_col,
        normalize_line_whitespace(strip_markup("description")).alias("text"),
    )


def _learn_aliases(texts: DataFrame, known_spellings: DataFrame) -> DataFrame:
    """Find words that usually co-occur with a label for which no known spelling matched."""
    # Append a null label to every text; its count gives the word's document frequency.
    unmatched_labels_sql = "array_append(array_except(stack, matches.label), NULL)"
    counts = (
        _as_lexicon(known_spellings)
        .with_matches(texts, "matches", "stack", "text")
        .select(
            expr(unmatched_labels_sql).alias("labels"),
            array_distinct(tokenize_words("text")).alias("words"),
        )
        .selectExpr("words", "explode_outer(labels) AS label")
        .selectExpr("label", "explode_outer(words) AS keyword")
        .groupBy("keyword", "label")
        .count()
    )
    min_count = greatest(
        lit(MIN_TEXTS_PER_SPELLING), col("texts") * MIN_SHARE_PER_SPELLING
    )
    return (
        counts.groupBy("keyword")
        .agg(
            expr("max(count) AS texts"),
            expr("max(struct(count, label)) FILTER (WHERE label IS NOT NULL) AS best"),
        )
        .filter(col("best.count") >= min_count)
        .select("keyword", "best.label")
    )


def _extract_mentions(
    texts: DataFrame, spellings: DataFrame, passthrough_col: str
) -> DataFrame:
    """Return one row per match in each line, with its ``technology`` and context ``words``."""
    lines = texts.select(passthrough_col, explode(split("text", "\n")).alias("line"))
    context_words = concat("around", add_prefix(col("around"), col("keyword")))
    return (
        _as_lexicon(spellings)
        .with_matches(lines, "matches", "stack", "line")
        .select(passthrough_col, "line", evaluate_once(col("matches")).alias("matches"))
        .filter("size(matches) > 0")
        .withColumn("around", array_distinct(tokenize_words("line")))
        .selectExpr(passthrough_col, "around", "inline(matches)")
        .select(
            passthrough_col,
            col("label").alias("technology"),
            context_words.alias("words"),
        )
    )
