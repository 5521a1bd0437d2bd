"""Synthetic test data and pure-Python reference implementations of corpus operators."""

import os
import random
import re

from tests.support import collect_dicts, create_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "Hello, World! It's 2024; they'RE here... 'tis",
    "Hello, World! It's 2024; they'RE here... 'tis",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE Ǆ ſ µ ½ ² é ́x Привет, МИР",
    "no break\u0085next em　wide\x1c\x1fsep​zero\x00nul  both",
    "日本語のテキスト 😀👩‍👩‍👧 ١٢٣ <s> </s> ▁ x▁ y",
    "  two  spaces \n\n  lines\r\n end  ",
    "a" * 63
    + " "
    + "a" * 64
    + " "
    + "a" * 65
    + " "
    + "thein" * 3000
    + " "
    + "!?" * 500,
    "some words over again, and again. " * 3000,
]


def vocabulary_path(name):
    """Return the path to a vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3)


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def make_words(count, seed):
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def replace_words(words, *positions, mark="x"):
    """Return a copy of the words with placeholders at the given positions."""
    return [f"{mark}{i}" if i in positions else word for i, word in enumerate(words)]


def reference_shingles(text, size):
    """Return the shingles of a text in order, as tuples of words."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return [tuple(words[start : start + size]) for start in starts]


def reference_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in ids}
