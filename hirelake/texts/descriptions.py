"""Clean descriptions and split them into sections, processing each text within a single row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    expr,
    lower,
    regexp_replace,
    split,
)

from hirelake.functions.expressions import evaluate_once
from hirelake.functions.markup import clean_lines, clean_text
from hirelake.operators.latest import latest
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows
from hirelake.vacancy import FETCH_ORDER, VACANCY_KEY

# 1-based line numbers of the headings. The summary has an implicit heading at 0.
_HEADING_INDEXES = (
    "filter(sequence(0, size(lines)), number -> labels[number] IS NOT NULL)"
)
# The lines between each heading and the next.
_BLOCKS = """
    transform(headings, (number, n) -> named_struct(
        'section', labels[number],
        'lines', slice(lines, number + 1, coalesce(get(headings, n + 1), size(labels)) - number - 1)
    ))"""
_MERGED_BLOCKS = """
    transform(array_distinct(blocks.section), section -> named_struct(
        'section', section,
        'lines', flatten(filter(blocks, block -> block.section = section).lines)
    ))"""


def clean_details(details: DataFrame) -> DataFrame:
    """Return the cleaned description for each fetch."""
    return details.select(
        "fetch_id", clean_text(col("description")).alias("description")
    )


def extract_phrase_fields(
    details: DataFrame, extractor: Callable[[Column], Column]
) -> DataFrame:
    """Return the fields ``extractor`` finds in the cleaned lines, omitting unmatched fetches."""
    extracted = details.withColumn(
        "found", evaluate_once(extractor(clean_lines(col("description"))))
    )
    return extracted.filter("found IS NOT NULL").select("fetch_id", "found.*")


def _with_lines(details: DataFrame, *columns: str) -> DataFrame:
    lines = evaluate_once(clean_lines(col("description"))).alias("lines")
    return details.select(*columns, lines).filter("size(lines) > 0")


def _normalize_headings(lines: Column | str) -> Column:
    """Lowercase each line and strip its trailing colon to match the lexicon's heading keywords."""
    return regexp_replace(lower(lines), r":(?=\n|\z)", "")


def split_sections(details: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per fetch and section; lines before the first heading go to 'summary'."""
    keywords = split(_normalize_headings(array_join("lines", "\n")), "\n")
    return (
        lexicon.with_labels(
            _with_lines(details, "fetch_id"), "labels", "section", keywords
        )
        .withColumn("labels", array_prepend("labels", "summary"))
        .withColumn("headings", expr(_HEADING_INDEXES))
        .withColumn("blocks", expr(_BLOCKS))
        .selectExpr("fetch_id", f"inline({_MERGED_BLOCKS})")
        .filter("size(lines) > 0")
        .selectExpr(
            "fetch_id",
            "section",
            r"array_join(lines, '\n') AS body",
            "size(lines) AS line_count",
        )
    )


def find_boilerplate(
    details: DataFrame,
    lexicon: Lexicon,
    min_vacancies: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Find non-heading lines shared by the latest descriptions of many of a site's vacancies."""
    latest_texts = latest(
        _with_lines(details, *VACANCY_KEY, *FETCH_ORDER), VACANCY_KEY, FETCH_ORDER
    )
    # Append a null sentinel line to each text; its count gives the number of texts per site.
    line_counts = checkpoint_rows(
        latest_texts.selectExpr("source", "explode(array_append(lines, NULL)) AS line")
        .groupBy("source", "line")
        .agg(expr("count(*) AS vacancies"))
        .filter(col("vacancies") >= min_vacancies)
    )
    site_totals = line_counts.filter("line IS NULL").selectExpr(
        "source", "vacancies AS texts"
    )
    return (
        line_counts.filter("line IS NOT NULL")
        .join(broadcast_if_small(site_totals), "source")
        .selectExpr("source", "line", "vacancies", "vacancies / texts AS share")
        .filter(col("share") >= min_share)
        .join(
            lexicon.best_labels("section"),
            _normalize_headings("line") == col("keyword"),
            "left_anti",
        )
    )
