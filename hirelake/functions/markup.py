"""Clean descriptions that contain HTML tags, entities and duplicate lines."""

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from hirelake.functions.expressions import map_literal, let
from hirelake.functions.text import SPACE, drop_semicolons, normalize_line_whitespace

# Group 1 is set for line-breaking tags. Group 2 consumes an unclosed tag and the rest of the
# text, so that it is scanned once rather than once for each '<' in it.
_TAG = (
    rf"(?:(<)/?(?i:br|p|div|ul|ol|li|h[1-6])(?=[{SPACE}/>])|</?[A-Za-z])[^>]*+>"
    r"|(</?[A-Za-z][^>]*+)"
)
_ENTITY = r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"

# All named HTML entities, with the far more common HTML 4 entities first for faster lookups.
_NAMED_ENTITIES = {
    name: html5[f"{name};"]
    for name in (
        *sorted(name2codepoint, key=name2codepoint.get),
        *(name[:-1] for name in html5 if name.endswith(";")),
    )
}

# HTML decodes numeric references 128 to 159 as Windows-1252 characters, not as control codes.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)


def strip_tags(text: Column) -> Column:
    """Strip HTML tags, replacing line break, block, list and heading tags with a newline."""
    # Replace every tag with a placeholder in one pass. Placeholders look like tags themselves, so
    # they can't collide with the remaining text.
    marked = regexp_replace(text, _TAG, "<x$1>$2")
    stripped = replace(replace(marked, lit("<x<>"), lit("\n")), lit("<x>"))
    return when(text.contains("<"), stripped).otherwise(text)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        when(code.between(128, 159), substring(lit(_WINDOWS_1252), code - 127, 1))
        .when(is_valid, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _decode_entity(name: Column) -> Column:
    code_from_hex = conv(regexp_extract(name, "^#[xX]0*(.{1,6})$", 1), 16, 10)
    code = coalesce(code_from_hex, substr(name, lit(2))).try_cast("int")
    named_value = try_element_at(map_literal(_NAMED_ENTITIES, "string"), name)
    raw_entity = concat(lit("&"), name, lit(";"))
    return coalesce(
        when(name.startswith("#"), let(code, _decode_code_point)),
        named_value,
        raw_entity,
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML entities that end in ';' in a single pass: '&amp;amp;' becomes '&amp;'."""
    segments = zip_with(
        split(text, _ENTITY),
        regexp_extract_all(text, lit(_ENTITY), 1),
        lambda prefix, name: concat_ws("", prefix, _decode_entity(name)),
    )
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def clean_lines(text: Column) -> Column:
    """Return the distinct non-empty lines, with markup and ';' removed and whitespace normalized."""
    plain_text = drop_semicolons(let(strip_tags(text), decode_entities))
    lines = transform(
        split(normalize_line_whitespace(plain_text), "\n"), lambda line: trim(line)
    )
    return array_distinct(array_remove(lines, ""))


def clean_text(text: Column) -> Column:
    """Join the cleaned lines with newlines, preserving nulls."""
    return array_join(clean_lines(text), "\n")
