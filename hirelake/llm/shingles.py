"""Word shingles as 64-bit hashes.

Text is tokenized on ASCII whitespace, and only A-Z are lowercased.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh3_64_intdigest

_SPACE = re.compile(rb"\s|$")
_BYTES_PER_CHUNK = 2**20
# The odd number nearest to 2**64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(text_col: str = "text") -> Column:
    """Cast the text column to binary for shingling, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def generate_hash_multipliers(namespace: str, count: int) -> np.ndarray:
    """Generate deterministic pseudorandom multipliers. Each is odd, so it permutes uint64."""
    return np.array(
        [xxh3_64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)], "u8"
    )


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash each sequence of ``shingle_size`` consecutive words, in order.

    A shorter text produces a single hash, or none if it has no words.
    """
    word_hashes = np.concatenate(
        [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            for words in _words(text)
        ]
    )
    num_shingles = max(len(word_hashes) - shingle_size, 0) + 1
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles *= _STRIDE
        shingles += word_hashes[offset : offset + num_shingles]
    return shingles


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, deduplicated ``shingle_hashes``."""
    shingles = np.sort(shingle_hashes(text, shingle_size))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _words(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start <= len(text):
        end = _SPACE.search(text, start + _BYTES_PER_CHUNK).start()
        yield text[start:end].lower().split()
        start = end + 1
