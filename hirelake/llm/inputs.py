"""Read corpus tables and resolve vocabulary file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.sizing import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DEFAULT_VOCABULARY = "word_bpe_49k.json"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with enough partitions to use all cores."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Resolve ``name`` relative to ``TOKENIZER_DIR``; absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
