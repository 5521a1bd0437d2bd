"""Pre-tokenize texts into the words that a tokenizer encodes individually.

No token crosses a *safe boundary*, so the chunks between such boundaries can be encoded
independently. This keeps long texts cheap and lets a batch process each distinct chunk and word
only once.
"""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from hirelake.llm.batches import lengths_to_offsets

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}

# Prefix that marks a word as an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Preprocessing for vocabularies with end-of-word suffixes: lowercase and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Preprocessing for plain byte-level vocabularies: whitespace attaches to the next word.
_BYTE_PRE_TOKENIZER = {**_WORD_PRE_TOKENIZERS[1], "use_regex": True}

# Latin and Cyrillic without combining marks, which behave the same in every Unicode version.
_LATIN_CYRILLIC_PATTERN = re.compile("[\x00-ſЀ-џ]*")
_BEFORE_SPACE_PATTERN = re.compile(r"(?<=\S)(?=[ \t-\r])")
_CHUNKS_PER_BATCH = 50_000


class DictionaryEncodedLists(NamedTuple):
    """Lists of indices into the ``distinct`` dictionary."""

    lists: pa.ListArray
    distinct: pa.Array


def dictionary_encode_lists(lists: pa.ListArray) -> DictionaryEncodedLists:
    """Dictionary-encode the list elements. ``lists`` must not be a slice of another array."""
    encoded = lists.values.dictionary_encode()
    return DictionaryEncodedLists(
        pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary
    )


def sum_by_list(index_lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sum the ``values`` referenced by each list of indices."""
    prefix_sums = lengths_to_offsets(values[index_lists.flatten().to_numpy()])
    offsets = index_lists.offsets.to_numpy()
    return np.diff(prefix_sums[offsets - offsets[0]])


def concatenate_by_list(
    index_lists: pa.ListArray, values: pa.ListArray
) -> pa.ListArray:
    """Concatenate the lists in ``values`` referenced by each list of indices."""
    gathered = values.take(index_lists.flatten())
    offsets = index_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        gathered.offsets.take(offsets - offsets[0]), gathered.values
    )


def split_texts(
    texts: pa.Array, split_fn: Callable[[str], list], item_type: pa.DataType
) -> pa.ListArray:
    """Apply ``split_fn`` to each text, flushing to Arrow in batches to limit Python memory use."""
    batches, buffer, num_buffered = [], [], 0
    for start in range(0, len(texts), _CHUNKS_PER_BATCH):
        for items in map(
            split_fn,
            texts.slice(start, _CHUNKS_PER_BATCH).to_numpy(zero_copy_only=False),
        ):
            buffer.append(items)
            num_buffered += len(items)
            if num_buffered >= _CHUNKS_PER_BATCH:
                batches.append(pa.array(buffer, pa.list_(item_type)))
                buffer, num_buffered = [], 0
    return pa.concat_arrays([*batches, pa.array(buffer, pa.list_(item_type))])


def read_tokenizer_definition(path: str) -> dict:
    """Read a ``tokenizer.json`` file and validate that it defines deterministic byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model = definition["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    options = [
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ]
    for token in definition["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if any(options):
        raise ValueError(
            f"{path} sets a model or added-token option that is not supported"
        )
    return definition


class PreTokenizer:
    """Runs the steps before BPE merging: added-token matching, normalization and splitting."""

    def __init__(self, definition: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps({**definition, **empty_model}))
        self._normalize = (
            tokenizer.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, reversed(added_tokens))) or '(?!)'})"
        )
        self._find_words = regex.compile(_WORD_PATTERN).findall
        normalizer = definition["normalizer"] or {}
        pre_tokenizer = definition["pre_tokenizer"]
        self._keeps_space = not normalizer and pre_tokenizer == _BYTE_PRE_TOKENIZER
        self._drops_space = (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )
        if re.search(r"\s", "".join(added_tokens)):
            self._keeps_space = self._drops_space = False

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, DictionaryEncodedLists]:
        """Return the chunk indices of each text and the UTF-8 words of each distinct chunk."""
        chunks = dictionary_encode_lists(self._chunks(texts))
        return chunks.lists, dictionary_encode_lists(
            split_texts(chunks.distinct, self._words, pa.binary())
        )

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_space:
            return pc.ascii_split_whitespace(texts)
        if self._keeps_space:
            return split_texts(texts, _BEFORE_SPACE_PATTERN.split, pa.string())
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def _words(self, chunk: str) -> list[bytes]:
        if (
            self._drops_space
            and _LATIN_CYRILLIC_PATTERN.fullmatch(chunk)
            and not self._added.search(chunk)
        ):
            chunk = chunk.lower()
            if chunk.isalpha():
                return [chunk.encode()]
            return [word.encode() for word in self._find_words(chunk)]
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(ADDED_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = self._pre_tokenize(self._normalize(part))
                words += [
                    word.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words
