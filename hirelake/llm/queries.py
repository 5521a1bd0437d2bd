"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, sha2, size

from hirelake.llm import bpe
from hirelake.llm.embeddings import find_near_duplicate_vectors
from hirelake.llm.inputs import DEFAULT_VOCABULARY, read_corpus, vocabulary_path
from hirelake.llm.language import identify_language, learn_profiles
from hirelake.llm.minhash import MinMaxHash, find_near_duplicate_groups
from hirelake.llm.mixing import mix_sources
from hirelake.llm.passages import remove_repeated_passages
from hirelake.llm.token_counts import count_tokens


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs."""
    docs = read_corpus(spark, data_dir, "documents")
    ids_as_text = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(docs, vocabulary_path(vocabulary)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = DEFAULT_VOCABULARY,
    context: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the model's context length."""
    docs = read_corpus(spark, data_dir, "documents")
    return count_tokens(docs, vocabulary_path(vocabulary)).select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > context).alias("over_limit")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with 25% of documents held out."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group based on its word bigrams."""
    docs = read_corpus(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words=2))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and group for each embedding."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning the text and removed spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its character count."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))
