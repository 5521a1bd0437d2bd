"""Text cleaning and tokenization. Whitespace follows Unicode, so it includes no-break spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
)

SPACE = r"\p{IsWhite_Space}"
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Treat '+' and '#' as word characters so that 'C' does not match 'C++' or 'C#'.
WORD_CHARACTER = r"[\p{L}\p{Nd}+#]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(SPACE_CHARACTERS))


def _collapse_spaces(text: Column | str, space_pattern: str) -> Column:
    # Skip single ASCII spaces, which are by far the most common case and need no replacement.
    return regexp_replace(text, f"{space_pattern}(?:{space_pattern}++|(?<! ))", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(_collapse_spaces(text, SPACE))


def normalize_line_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space, preserving newlines."""
    return _collapse_spaces(text, rf"[{SPACE}&&[^\n]]")


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return regexp_like(text, lit(f"[^{SPACE}]"))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls and empty strings with 'unknown', the placeholder used in the marts."""
    return coalesce(null_if_empty(text), lit("unknown"))


def drop_semicolons(text: Column | str) -> Column:
    """Remove ';', which is the delimiter in export files."""
    return replace(text, lit(";"))


def split_distinct(text: Column | str, separator: str) -> Column:
    """Split on a regex, trim each item and drop empty and duplicate items, preserving order."""
    return array_distinct(array_remove(transform(split(text, separator), strip), ""))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase word tokens, preserving order."""
    return array_remove(split(lower(text), f"[^{WORD_CHARACTER}]+"), "")
