"""Test the corpus queries on the sample tables."""

from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelake.definitions import sql_definitions
from hirelake.llm import queries
from hirelake.llm.__main__ import main
from tests.llm.support import collect_by_key, reference_shingles
from tests.support import assert_same_rows, read_input_rows


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("near_duplicate_documents", "documents"),
        ("near_duplicate_embeddings", "embeddings"),
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, name, table):
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
    expected = pa.table(connection.sql(sql_definitions()[name])).to_pylist()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_key(queries.document_languages(spark, sample_dir))
    pairs = [
        (doc, predictions[doc["doc_id"]])
        for doc in read_input_rows(sample_dir, "documents")
    ]
    assert (
        mean(doc["lang"] == row["lang_pred"] for doc, row in pairs if row["held_out"])
        >= 0.98
    )


def test_encoder_token_counts_match_reference_tokenizer(spark, tiny_dir):
    digests = queries.token_digests(spark, tiny_dir)
    counts = queries.token_counts(spark, tiny_dir)
    assert_same_rows(
        digests.select("doc_id", "n_tokens"), counts.select("doc_id", "n_tokens")
    )


def test_removes_cross_document_duplicate_passages_from_sample(
    spark, sample_dir, output_dir
):
    main(["documents_without_repeats", sample_dir, output_dir])
    deduped_by_id = {
        row["doc_id"]: row for row in pq.read_table(output_dir).to_pylist()
    }

    seen_passages, seen_shingles = set(), set()
    for doc in sorted(
        read_input_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        row, doc_shingles = deduped_by_id[doc["doc_id"]], reference_shingles(
            doc["text"], 5
        )
        assert seen_passages.isdisjoint(reference_shingles(row["text"], 50))
        assert (
            row["text"] == doc["text"]
            or sum(shingle in seen_shingles for shingle in doc_shingles) >= 40
        )
        seen_passages.update(
            words for words in reference_shingles(doc["text"], 50) if len(words) == 50
        )
        seen_shingles.update(doc_shingles)
    assert sum(row["removed_words"] > 0 for row in deduped_by_id.values()) > 50
