"""Detect and remove page boilerplate, such as buttons and footers, from vacancy descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, regexp_replace, split

from hirelake.learning.classifier import WordClassifier, add_fallback_example
from hirelake.learning.features import distinct_words


def _tokenize_lines(texts: DataFrame, *columns: str) -> DataFrame:
    """Return each line's ``number`` and ``words``. Numbers are normalized to 0 as counters vary."""
    return texts.select(
        *columns, posexplode(split("description", "\n")).alias("number", "line")
    ).select(
        *columns,
        "number",
        distinct_words(regexp_replace("line", r"\d+", "0")).alias("words"),
    )


def train(labelled_texts: DataFrame) -> WordClassifier:
    """Train a line classifier on rows with ``description`` and ``noise_lines``."""
    examples = _tokenize_lines(labelled_texts, "noise_lines").selectExpr(
        "words", "coalesce(array_contains(noise_lines, number), false) AS label"
    )
    return WordClassifier.train(
        add_fallback_example(examples, False), "multinomial", smoothing=0.025
    )


def remove_noise(model: WordClassifier, texts: DataFrame) -> DataFrame:
    """Return each fetch's predicted ``noise_lines`` and its ``description`` with them removed."""
    noise_lines = (
        model.predict(_tokenize_lines(texts, "fetch_id"))
        .groupBy("fetch_id")
        .agg(expr("sort_array(collect_list(IF(label, number, NULL))) AS noise_lines"))
    )
    content_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), noise_lines), n -> lines[n])"
    return (
        texts.selectExpr("fetch_id", r"split(description, '\n') AS lines")
        .join(noise_lines, "fetch_id")
        .selectExpr(
            "fetch_id",
            "noise_lines",
            rf"array_join({content_lines_sql}, '\n') AS description",
        )
    )
