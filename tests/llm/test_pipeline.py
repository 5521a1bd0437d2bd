"""Test that each corpus pipeline stage passes its output to the next."""

from tokenizers import Tokenizer

import corpus_pipeline
from hirelake.llm.inputs import DEFAULT_VOCABULARY, SCHEMAS
from hirelake.session import staged
from tests.llm.support import replace_words, vocabulary_path, make_words
from tests.support import create_df, collect_sorted_tuples

CONFLICTING_COLUMNS = ["score", "kept", "passages", "rate", "copy", "rest"]


def test_chained_stages_handle_edge_case_rows_and_conflicting_columns(spark):
    base_words = make_words(200, 1)
    unique_words = make_words(40_000, 2)
    texts = [
        base_words,
        base_words,
        replace_words(base_words, 100),
        unique_words + base_words[:60],
        base_words[100:160],
        make_words(9, 3),
    ]
    texts = [*map(" ".join, texts), None, "", "12345", "Совсем другой язык"]
    rows = [
        (n, text, "en" if n < 5 else None, "web", 1) for n, text in enumerate(texts)
    ]
    rows += [rows[5], (None, texts[5], None, None, None)]
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    docs = original = create_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := staged(stage(spark, docs, "")))
    language_filtered, doc_deduped, passage_deduped, mixed, encoded = results

    assert all(result.dtypes == original.dtypes for result in results[:-1])
    assert collect_sorted_tuples(language_filtered, "doc_id", "lang") == [
        (n, "en") for n in (0, 1, 2, 3, 4, 5, 5, None)
    ]
    assert collect_sorted_tuples(doc_deduped, "doc_id") == [
        (0,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
    remaining_text = " ".join(unique_words) + " "
    expected = [
        (0, texts[0], 1),
        (3, remaining_text, len(remaining_text)),
        (5, texts[5], 1),
        (None, texts[5], None),
    ]
    assert (
        collect_sorted_tuples(passage_deduped, "doc_id", "text", "n_chars") == expected
    )
    assert (
        set()
        < set(collect_sorted_tuples(mixed))
        <= set(collect_sorted_tuples(passage_deduped))
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_VOCABULARY))
    assert collect_sorted_tuples(
        encoded, "doc_id", "token_ids", *CONFLICTING_COLUMNS
    ) == [
        (doc_id, tokenizer.encode(text).ids, *CONFLICTING_COLUMNS)
        for doc_id, text, *_ in collect_sorted_tuples(mixed)
    ]


def test_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
