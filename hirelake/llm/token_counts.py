"""Count tokens with the tokenizer library's native batch encoder.

Batches are sized by bytes rather than rows, so a few long texts can't inflate a batch. Texts are
split at boundaries that no token can cross, each distinct chunk is encoded once per batch, and
only the lengths are returned to Spark.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct, zeroifnull
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm.batches import (
    make_batch_udf,
    rebatch_by_bytes,
    sanitize_text,
    with_struct_fields,
)
from hirelake.llm.vocabulary import (
    ADDED_TOKEN_MARKER,
    BYTE_ALPHABET,
    PreTokenizer,
    dictionary_encode_lists,
    split_texts,
    read_tokenizer_definition,
    sum_by_list,
)

BATCH_BYTES = 32 * 2**20
# The encoders return one Python object per text, so they need much smaller batches.
_ENCODER_BATCH_BYTES = 2**16
_SINGLE_SPACE_PATTERN = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")

TokenCountFn = Callable[[pa.Array], np.ndarray]


def count_tokens(
    docs: DataFrame, vocabulary: str, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text, excluding BOS and EOS tokens.

    ``vocabulary`` is the path to a byte-level ``.json`` file or a SentencePiece ``.model`` file.
    Special-token strings get the library's default handling. Null text is treated as empty, so
    both counts are 0. Rows are processed independently and duplicates are preserved. Existing
    columns with either output name are overwritten; all others pass through.
    """
    if vocabulary.endswith(".model"):
        build_counter, content = _build_piece_counter, Path(vocabulary).read_bytes()
    else:
        build_counter, content = _build_word_counter, read_tokenizer_definition(
            vocabulary
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(content)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = build_counter(broadcast_vocab.value)
        return (
            pa.array(count(texts)) for texts in rebatch_by_bytes(batches, batch_bytes)
        )

    counts = struct(
        zeroifnull(octet_length(text)).cast("long").alias("n_bytes"),
        make_batch_udf(count_batch_tokens, pa.int64())(sanitize_text(text)).alias(
            "n_tokens"
        ),
    )
    return with_struct_fields(docs, counts, ["n_bytes", "n_tokens"])


def _encoded_lengths(
    chunks: pa.Array, encode_batch: Callable[[list], list]
) -> np.ndarray:
    batches = (
        batch.to_numpy(zero_copy_only=False)
        for batch in rebatch_by_bytes([chunks], _ENCODER_BATCH_BYTES)
    )
    lengths = (
        len(tokens) for batch in batches for tokens in encode_batch(batch.tolist())
    )
    return np.fromiter(lengths, np.int32, len(chunks))


def _build_word_counter(definition: dict) -> TokenCountFn:
    # Spark allocates one core to this task, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    pre_tokenizer = PreTokenizer(definition)
    model = Tokenizer.from_str(json.dumps({"model": definition["model"]}))

    def encode_batch(words: list[bytes]) -> list:
        # Replace each added token with the marker byte, which also encodes to exactly one token.
        words = [
            ADDED_TOKEN_MARKER if word.startswith(ADDED_TOKEN_MARKER) else word
            for word in words
        ]
        byte_level_words = [
            word.decode("latin-1").translate(BYTE_ALPHABET) for word in words
        ]
        return model.encode_batch_fast(byte_level_words, add_special_tokens=False)

    def count(texts: pa.Array) -> np.ndarray:
        chunks, words = pre_tokenizer.split(texts)
        return sum_by_list(
            chunks,
            sum_by_list(words.lists, _encoded_lengths(words.distinct, encode_batch)),
        )

    return count


def _build_piece_counter(content: bytes) -> TokenCountFn:
    model = SentencePieceProcessor(model_proto=content, num_threads=1)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    # Splitting on a single space is safe if no piece spans it and the model adds a prefix space.
    can_split = model.normalize("a") == "▁a" and not any(
        "▁" in p.lstrip("▁") for p in pieces
    )

    def count(texts: pa.Array) -> np.ndarray:
        if not can_split:
            return _encoded_lengths(texts, model.encode).astype(np.int64)
        chunks = dictionary_encode_lists(
            split_texts(texts, _SINGLE_SPACE_PATTERN.split, pa.string())
        )
        return sum_by_list(
            chunks.lists, _encoded_lengths(chunks.distinct, model.encode)
        )

    return count
