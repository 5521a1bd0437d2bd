"""Grouping descriptions by what they are about, without labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    split,
)
from pyspark.sql.types import StructType

from hirelake.functions.expressions import evaluate_once
from hirelake.learning.classifier import NUM_FEATURES
from hirelake.learning.features import distinct_words
from hirelake.operators.sizing import broadcast_if_small
from hirelake.operators.skew import lookup_join
from hirelake.session import checkpoint_rows

KEYWORDS_PER_TOPIC = 8


def _compute_word_weights(texts: DataFrame, size: int) -> DataFrame:
    """The ``weight`` of every word with a letter in each text.

    A word weighs more the fewer texts have it, and the more different lines it stands in: buttons
    and headings always come in the same one. The words of a line share one vote, or else a long
    stock sentence would outweigh the subject.
    """
    lettered = F.filter(distinct_words("line"), lambda word: word.rlike(r"\p{L}"))
    uses = checkpoint_rows(
        texts.select("fetch_id", explode(split("description", "\n")).alias("line"))
        .select("fetch_id", evaluate_once(lettered).alias("words"))
        .selectExpr(
            "fetch_id", "words", "xxhash64(words) AS line", "size(words) AS in_line"
        )
        .selectExpr("fetch_id", "line", "in_line", "explode(words) AS word")
    )
    worth = f"pow(ln({size + 1} / count(DISTINCT fetch_id)), 2) * ln(1 + count(DISTINCT line))"
    vocabulary = uses.groupBy("word").agg(expr(worth).alias("worth"))
    return (
        lookup_join(uses, vocabulary, ["word"], ["fetch_id"], "inner")
        .groupBy("fetch_id", "word")
        .agg(expr("max(worth / in_line) AS weight"))
    )


def _build_feature_vectors(weights: DataFrame) -> DataFrame:
    # SQL has no constructor for sparse vectors, but the JSON reader fills their four fields.
    fields = f"""
        to_json(named_struct('features', named_struct(
            'type', 0, 'size', {NUM_FEATURES}, 'indices', entries.index, 'values', entries.weight
        )))"""
    vector = from_json(expr(fields), StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        weights.groupBy(
            "fetch_id", pmod(F.hash("word"), lit(NUM_FEATURES)).alias("index")
        )
        .agg(F.sum("weight").alias("weight"))
        .groupBy("fetch_id")
        .agg(expr("sort_array(collect_list(struct(index, weight))) AS entries"))
        .select("fetch_id", vector.alias("features"))
    )


def _extract_topic_keywords(weights: DataFrame, assigned: DataFrame) -> DataFrame:
    ranking = Window.partitionBy("topic").orderBy(desc("weight"), "word")
    return (
        weights.join(assigned, "fetch_id")
        .groupBy("topic", "word")
        .agg(expr("sum(weight) AS weight"))
        .withColumn("rank", row_number().over(ranking))
        .filter(col("rank") <= KEYWORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(expr("sort_array(collect_list(struct(rank, word))).word AS keywords"))
    )


def with_topics(texts: DataFrame, topics: int, seed: int = 1) -> DataFrame:
    """Replace each ``description`` by its ``topic``, with the topic's ``keywords`` and size.

    Topics are clusters of spherical k-means. There are fewer than ``topics`` only if too few
    texts differ, and only a text without any word has none.
    """
    texts = checkpoint_rows(texts)
    size = texts.count()
    weights = checkpoint_rows(_compute_word_weights(texts, size))
    vectors = checkpoint_rows(_build_feature_vectors(weights))
    if vectors.isEmpty():
        return texts.drop("description").selectExpr(
            "*",
            "CAST(NULL AS int) AS topic",
            "CAST(NULL AS array<string>) AS keywords",
            "CAST(NULL AS bigint) AS topic_size",
        )
    learner = KMeans(
        k=topics, distanceMeasure="cosine", predictionCol="topic", seed=seed
    )
    assigned = checkpoint_rows(
        learner.fit(vectors).transform(vectors).select("fetch_id", "topic")
    )
    sizes = assigned.groupBy("topic").agg(expr("count(*) AS topic_size"))
    summaries = broadcast_if_small(
        _extract_topic_keywords(weights, assigned).join(sizes, "topic")
    )
    return (
        texts.join(assigned.join(summaries, "topic"), "fetch_id", "left")
        .select(*texts.columns, "topic", "keywords", "topic_size")
        .drop("description")
    )
