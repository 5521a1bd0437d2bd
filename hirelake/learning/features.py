"""Extract bag-of-words features from vacancy descriptions."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, concat_ws, regexp_replace, transform

from hirelake.functions.text import tokenize_words

_MARKUP = r"</?[A-Za-z][^<>]*>|&#?\w+;"


def strip_markup(text: Column | str) -> Column:
    """Replace each HTML tag and entity with a space, since neither is ever part of a word."""
    return regexp_replace(text, _MARKUP, " ")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words in the text, ignoring markup."""
    return array_distinct(tokenize_words(strip_markup(text)))


def add_prefix(tokens: Column, prefix: Column) -> Column:
    """Prefix each token to distinguish it from identical tokens from another source."""
    return transform(tokens, lambda token: concat_ws(":", prefix, token))


def with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, the hashed term frequencies of ``words``. Hashing needs no vocabulary."""
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features
    ).transform(df)
