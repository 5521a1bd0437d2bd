"""Keyword matching against a manually maintained lexicon."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    try_element_at,
)

from hirelake.functions.expressions import nested_literal
from hirelake.functions.text import WORD_CHARACTER
from hirelake.operators.sizing import broadcast_if_small

MAX_ENTRIES = 200_000
MATCHES_TYPE = (
    "array<struct<priority: int, entry_id: bigint, label: string, keyword: string>>"
)
_WORD_START = f"(?<!{WORD_CHARACTER})"
_WORD_END = f"(?!{WORD_CHARACTER})"


class Lexicon:
    """Matcher for entries with ``entry_id``, ``kind``, ``keyword``, ``label`` and ``priority``.

    Keywords match literally and case-insensitively, and must not be adjacent to a letter, digit,
    '+' or '#'. Entries are ranked by ascending priority and then ascending ID, so the lowest
    values win.

    The keywords of each kind are compiled into a single trie-based regex, which scans each text
    once, needs no shuffle, and costs about the same regardless of the number of keywords. A
    lexicon with more than ``MAX_ENTRIES`` entries is rejected.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.filter("keyword != ''").withColumn(
            "keyword", lower("keyword")
        )

    def of_kind(self, kind: str) -> DataFrame:
        """Return the entries of the given kind, with lowercase keywords."""
        return self.entries.filter(col("kind") == kind).drop("kind")

    def best_labels(self, kind: str) -> DataFrame:
        """Return the top-ranked ``label`` per lowercase ``keyword``, for exact-match joins."""
        best_label = expr("min_by(label, struct(priority, entry_id)) AS label")
        return broadcast_if_small(self.of_kind(kind).groupBy("keyword").agg(best_label))

    def with_matches(
        self, df: DataFrame, output_col: str, kind: str, text: Column | str
    ) -> DataFrame:
        """Add a non-null array of the entries whose keyword occurs in ``text``, in rank order."""
        entries_by_keyword = self._by_keyword[kind]
        if not entries_by_keyword:
            return df.withColumn(output_col, expr(f"CAST(array() AS {MATCHES_TYPE})"))
        prefix_entries = {
            keyword: [
                entry
                for prefix in _leading_phrases(keyword)
                for entry in entries_by_keyword.get(prefix, ())
            ]
            for keyword in entries_by_keyword
        }
        lowercase_text = lower(coalesce(text, lit("")))
        matched_keywords = regexp_extract_all(
            lowercase_text, lit(_longest_keyword_pattern(list(entries_by_keyword))), 1
        )
        matches = transform(
            array_distinct(matched_keywords),
            _build_literal_lookup(prefix_entries, MATCHES_TYPE),
        )
        return df.withColumn(output_col, sort_array(array_distinct(flatten(matches))))

    def with_labels(
        self, df: DataFrame, output_col: str, kind: str, texts: Column
    ) -> DataFrame:
        """Add an array with the top-ranked exact-match label for each lowercase string in ``texts``."""
        label_by_keyword = {
            keyword: keyword_entries[0]["label"]
            for keyword, keyword_entries in self._by_keyword[kind].items()
        }
        return df.withColumn(
            output_col,
            transform(texts, _build_literal_lookup(label_by_keyword, "string")),
        )

    @cached_property
    def _by_keyword(self) -> Mapping[str, dict[str, list[dict]]]:
        """Entries indexed by kind and keyword, in rank order."""
        entries = self.entries.take(MAX_ENTRIES + 1)
        if len(entries) > MAX_ENTRIES:
            raise ValueError(f"the lexicon has more than {MAX_ENTRIES} entries")
        entries_by_kind = defaultdict(dict)
        for entry in sorted(
            entries, key=lambda entry: (entry.priority, entry.entry_id)
        ):
            entries_by_kind[entry.kind].setdefault(entry.keyword, []).append(
                entry.asDict()
            )
        return entries_by_kind


def _build_literal_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup over a literal hash table. Spark scans maps linearly, so buckets stay small."""
    buckets = [{} for _ in range(len(mapping) // 4 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: try_element_at(
        hash_table[(crc32(key) % len(buckets)).cast("int")], key
    )


def _leading_phrases(keyword: str) -> list[str]:
    """Return the keyword and its prefixes ending at a word boundary, e.g. 'sql' for 'sql server'."""
    return [keyword] + [
        keyword[:end]
        for end, character in enumerate(keyword)
        if not (character.isalpha() or character.isdecimal() or character in "+#")
    ]


def _longest_keyword_pattern(keywords: list[str]) -> str:
    """Build a regex capturing the longest keyword at each word start; lookahead allows overlaps."""
    first_chars = "".join(map(re.escape, sorted({keyword[0] for keyword in keywords})))
    return f"(?=[{first_chars}]){_WORD_START}(?=({_build_trie_pattern(sorted(keywords, reverse=True))}){_WORD_END})"


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie regex for ``words``, which must be sorted descending so longer matches win."""
    if len(words) == 1:
        return re.escape(words[0])
    prefix = commonprefix(words)
    suffix_groups = groupby(
        (word[len(prefix) :] for word in words), key=lambda suffix: suffix[:1]
    )
    return f"{re.escape(prefix)}(?:{'|'.join(_build_trie_pattern(list(group)) for _, group in suffix_groups)})"
