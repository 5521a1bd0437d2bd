"""Test encoding, decoding and token counting against reference tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm import bpe
from hirelake.llm.batches import rebatch_by_bytes
from hirelake.llm.token_counts import count_tokens
from hirelake.llm.vocabulary import read_tokenizer_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    collect_by_key,
    documents,
    vocabulary_path,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "  ", "'s", "'LL", "the", "aaa", "<|endoftext|>", "\xa0", "Σ"]
)
TEXTS = st.lists(
    TEXT_FRAGMENTS | st.text(st.characters(max_codepoint=0x4FF)) | st.text()
).map("".join)


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTES])
def codec(request):
    path = vocabulary_path(request.param)
    return path, Tokenizer.from_file(path), bpe.Encoder(read_tokenizer_definition(path))


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_reference_tokenizer(codec, texts):
    _, tokenizer, encoder = codec
    actual = [
        ids for batch in encoder.encode([pa.array(texts)]) for ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_round_trip_matches_reference_tokenizer(spark, codec):
    path, tokenizer, _ = codec
    docs = documents(spark, EDGE_CASE_TEXTS)
    actual = collect_by_key(bpe.round_trip(docs, path))
    assert actual == collect_by_key(bpe.decode(bpe.encode(docs, path), path))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id]["token_ids"] == ids
        assert actual[doc_id]["decoded"] == tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc_id]["decoded"] == (text or "") or not path.endswith(BYTES)


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark, [([64, None, -1, 10**6, 65],), (None,)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(df, vocabulary_path(BYTES)).collect()
    ] == ["ab", ""]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES, PIECES])
def test_counts_match_reference_tokenizer_on_full_texts(spark, name):
    path = vocabulary_path(name)
    tokenizer = (
        SentencePieceProcessor(path) if name == PIECES else Tokenizer.from_file(path)
    )
    actual = collect_by_key(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), path, batch_bytes=200)
    )
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        sizes = actual[doc_id]["n_bytes"], actual[doc_id]["n_tokens"]
        assert sizes == (len(text.encode()), len(tokenizer.encode(text)))


def test_rebatches_by_byte_size():
    batches = [
        pa.array(["a" * size for size in sizes]) for sizes in ([40, 500, 10], [10, 70])
    ]
    rebatched_sizes = [
        [*map(len, batch.to_pylist())] for batch in rebatch_by_bytes(batches, 100)
    ]
    assert rebatched_sizes == [[40], [500], [10, 10], [70]]


@pytest.mark.parametrize(
    ("operator", "added"),
    [(bpe.encode, {"token_ids": [320]}), (count_tokens, {"n_bytes": 1, "n_tokens": 1})],
)
def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, operator, added
):
    row = {
        "doc_id": None,
        "text": "a",
        "token_ids": "x",
        "n_tokens": "y",
        "record": "z",
    }
    docs = create_df(
        spark,
        [row] * 2,
        f"{DOCS_SCHEMA}, token_ids string, n_tokens string, record string",
    )
    assert (
        collect_dicts(operator(docs, vocabulary_path(WORD_ENDS))) == [row | added] * 2
    )
    assert operator(docs.limit(0), vocabulary_path(WORD_ENDS)).collect() == []


def test_handles_batch_of_only_null_and_blank_texts(spark):
    docs = create_df(spark, [(1, None), (2, " ")], DOCS_SCHEMA)
    actual = count_tokens(
        bpe.round_trip(docs, vocabulary_path(WORD_ENDS)), vocabulary_path(WORD_ENDS)
    )
    assert (
        collect_sorted_tuples(actual, "token_ids", "decoded", "n_tokens")
        == [([], "", 0)] * 2
    )
