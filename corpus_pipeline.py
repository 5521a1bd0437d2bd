"""Pipeline that turns raw documents into a shuffled training mix of token IDs.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``.
See each stage's operator for how it handles nulls, duplicate rows and extra columns. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from hirelake.functions.expressions import unique_column_name
from hirelake.llm import bpe
from hirelake.llm.groups import quoted
from hirelake.llm.inputs import read_corpus, vocabulary_path
from hirelake.llm.language import keep_known_languages, learn_min_scores, learn_profiles
from hirelake.llm.minhash import drop_near_duplicates
from hirelake.llm.mixing import mix_sources
from hirelake.llm.passages import remove_repeated_passages
from hirelake.session import staged, staging


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill in missing labels."""
    return keep_known_languages(docs, learn_profiles(docs), learn_min_scores(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; drop documents left empty."""
    packed_df, column_exprs = _pack_passthrough_columns(
        docs, "doc_id", "text", "n_chars"
    )
    is_modified = col("removed_words") > 0
    deduped_df = remove_repeated_passages(packed_df).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    overrides = {
        "text": col("text"),
        "n_chars": when(is_modified, length("text")).otherwise(col("n_chars")),
    }
    return deduped_df.select(
        *(overrides.get(name, column_exprs[name]).alias(name) for name in docs.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    packed_df, column_exprs = _pack_passthrough_columns(
        docs, "doc_id", "text", "source"
    )
    return mix_sources(packed_df).select(
        *(column_exprs[name].alias(name) for name in docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids`` and the token count, ``n_tokens``."""
    encoded_df = bpe.encode(docs, vocabulary_path())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, writing and rereading each result."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with staging(spark) as materialize:
        for _, transform in upstream_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))


def _pack_passthrough_columns(
    docs: DataFrame, *required_cols: str
) -> tuple[DataFrame, dict]:
    """Pack passthrough columns into a struct so they can't collide with an operator's columns.

    Also returns a mapping from each original column name to the expression that restores it.
    """
    struct_col = unique_column_name(docs, "rest")
    passthrough_cols = [name for name in docs.columns if name not in required_cols]
    column_exprs = {
        name: col(name) if name in required_cols else col(struct_col)[name]
        for name in docs.columns
    }
    return (
        docs.select(
            *required_cols, struct(*map(quoted, passthrough_cols)).alias(struct_col)
        ),
        column_exprs,
    )
