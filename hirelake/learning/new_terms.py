"""Discover candidate terms that appear in the same contexts as known technologies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    levenshtein,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    translate,
)

from hirelake.functions.text import WORD_CHARACTER, tokenize_words
from hirelake.learning.features import strip_markup
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows

# Russian-to-Latin transliteration table. The hard and soft signs have no mapping and are dropped.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюяъь"
_LATIN = "abvgdeejziiklmnoprstufhccssyeua"

# Normalize equivalent spellings first, then strip ignored characters and collapse repeated letters.
_PHONETIC_RULES = (
    ("dj", "j"),
    ("x", "ks"),
    ("c(?=[eiy])", "s"),
    ("[cq]", "k"),
    ("ph", "f"),
)
_IGNORED_CHARACTERS = r"[aeiouyhw]|[^a-z+#]"


def _transliterate(word: Column | str) -> Column:
    """Transliterate to Latin, treating Cyrillic 'с' before '+' or '#' as its homoglyph 'c'."""
    normalized = replace(regexp_replace(word, "с(?=[+#])", "c"), lit("ч"), lit("ch"))
    return translate(normalized, _CYRILLIC, _LATIN)


def phonetic_key(word: Column | str) -> Column:
    """Return a consonant-based phonetic key that is robust to script, inflection and most typos."""
    key = _transliterate(word)
    for pattern, replacement in (
        *_PHONETIC_RULES,
        (_IGNORED_CHARACTERS, ""),
        (r"([a-z])\1+", "$1"),
    ):
        key = regexp_replace(key, pattern, replacement)
    return key


def _build_keyword_phonetic_keys(lexicon: Lexicon) -> DataFrame:
    """Return each stack keyword's full, prefix and first-word phonetic keys as ``sound``."""
    prefixes_sql = "transform(sequence(least(3, length(whole)), length(whole)), n -> left(whole, n))"
    return (
        lexicon.of_kind("stack")
        .filter("length(keyword) > 1")
        .withColumn("whole", phonetic_key("keyword"))
        .withColumn("first", phonetic_key(get(tokenize_words("keyword"), 0)))
        .withColumn(
            "sound", expr(f"explode(array_union({prefixes_sql}, array(first)))")
        )
        .select("sound", "keyword", "label", "entry_id")
    )


def _count_word_contexts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the texts in which each ``word`` follows each two-token ``context``."""
    tokens = regexp_extract_all(
        lower(strip_markup("description")), lit(rf"{WORD_CHARACTER}+|[\n(),:/«]"), 0
    )
    trigrams_sql = """
        explode(array_distinct(transform(
            tokens, (word, n) -> concat_ws(' ', get(tokens, n - 2), get(tokens, n - 1), word)
        ))) AS phrase"""
    known_words = (
        lexicon.of_kind("stack")
        .select(explode(tokenize_words("keyword")).alias("word"))
        .distinct()
    )
    return (
        texts.select(tokens.alias("tokens"))
        .selectExpr(trigrams_sql)
        .groupBy("phrase")
        .agg(expr("count(*) AS uses"))
        .selectExpr(
            "regexp_extract(phrase, '^(.*) ', 1) AS context",
            "substring_index(phrase, ' ', -1) AS word",
            "uses",
        )
        .filter(r"word RLIKE '\\p{L}'")
        .join(
            broadcast_if_small(known_words.withColumn("known", lit(True))),
            "word",
            "left",
        )
    )


def propose_new_terms(
    texts: DataFrame, lexicon: Lexicon, min_uses: int = 2, min_score: float = 0.4
) -> DataFrame:
    """Return words missing from the lexicon that appear in typical technology contexts.

    ``score`` is the share of known technologies in the word's contexts, averaged over its
    ``uses``. A word that matches a keyword phonetically is proposed as a 'spelling' of that
    ``technology``; any other word is proposed as 'new'.
    """
    context_counts = checkpoint_rows(_count_word_contexts(texts, lexicon))
    # Require multiple technologies per context to exclude fixed phrases such as 'Node' + 'js'.
    contexts = (
        context_counts.groupBy("context")
        .agg(
            expr("sum(IF(known, uses, 0)) / sum(uses) AS share"),
            expr("count(known) AS technologies"),
        )
        .filter("technologies > 1")
    )
    candidates = (
        context_counts.filter("known IS NULL")
        .join(broadcast_if_small(contexts), "context", "left")
        .groupBy("word")
        .agg(expr("sum(uses) AS uses"), expr("sum(uses * share) / sum(uses) AS score"))
        .filter((col("uses") >= min_uses) & (col("score") >= min_score))
        .withColumn("sound", phonetic_key("word"))
    )
    match_order = struct(
        levenshtein(_transliterate("word"), _transliterate("keyword")), "entry_id"
    )
    return (
        candidates.join(
            broadcast_if_small(_build_keyword_phonetic_keys(lexicon)), "sound", "left"
        )
        .groupBy("word", "uses", "score")
        .agg(min_by("label", match_order).alias("technology"))
        .withColumn("proposal", expr("IF(technology IS NULL, 'new', 'spelling')"))
        .select("word", "proposal", "technology", "uses", "score")
    )
