"""Extract card, detail and reject rows. ``pages`` is always the output of ``parse_pages``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hirelake.functions.text import drop_semicolons
from hirelake.functions.urls import resolve_url
from hirelake.pages.layouts import CARD_FIELDS, DETAIL_FIELDS, LAYOUTS
from hirelake.pages.parsing import parse_anchors, parse_pages

CARD_IS_READABLE = "card.href IS NOT NULL AND card.complete"


def extract_valid_cards(pages: DataFrame) -> DataFrame:
    """Return cards that have a link and every field in their site's layout; other fields are null.

    ``position`` indexes all cards on a page, including invalid ones. Rows are not deduplicated.
    """
    return (
        pages.selectExpr("*", "posexplode(cards) AS (position, card)")
        .filter(CARD_IS_READABLE)
        .withColumn("link", resolve_url(col("url"), col("card.href")))
        .selectExpr(
            "page_id",
            "position",
            "source",
            "term",
            "captured_at",
            "to_date(captured_at) AS date_of_download",
            "link",
            *(f"card.{name}" for name in CARD_FIELDS),
        )
    )


def extract_site_cards(captures: DataFrame, source: str) -> DataFrame:
    """Return the distinct valid cards from one site's listing pages, with that site's fields."""
    listings = captures.filter((col("source") == source) & (col("kind") == "listing"))
    columns = [
        "page_id",
        "position",
        "term",
        "captured_at",
        "link",
        *LAYOUTS[source].card_fields,
    ]
    return extract_valid_cards(parse_pages(listings)).selectExpr(*columns).distinct()


def detail_fields(pages: DataFrame) -> DataFrame:
    """Return each detail page's fields, null where missing. Rows are not deduplicated."""
    return (
        pages.filter("kind = 'detail'")
        .withColumn("description", drop_semicolons("description"))
        .selectExpr("page_id", "source", "url AS link", "captured_at", *DETAIL_FIELDS)
    )


def extract_rejects(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the invalid pages (``position`` -1) and cards of known sites, with a ``reason``.

    ``extra_columns`` are additional SQL expressions to select from the page row.
    """
    page_reason = """
        CASE WHEN NOT has_html THEN 'no_html'
             WHEN kind = 'listing' AND cards IS NULL THEN 'no_container'
             WHEN kind = 'detail' AND description IS NULL THEN 'no_description' END"""
    reason = """
        CASE WHEN position IS NULL THEN page_reason
             WHEN card.href IS NULL THEN 'no_link'
             WHEN NOT card.complete THEN 'missing_field' END"""
    return (
        pages.filter(
            col("source").isin(*LAYOUTS) & col("kind").isin("listing", "detail")
        )
        .withColumn("page_reason", expr(page_reason))
        .selectExpr("*", "posexplode_outer(cards) AS (position, card)")
        .selectExpr(
            "page_id",
            "coalesce(position, -1) AS position",
            "source",
            "url",
            f"{reason} AS reason",
            *extra_columns,
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def links(captures: DataFrame) -> DataFrame:
    """Return every link on each distinct page, with its raw ``href`` and absolute ``target``."""
    return (
        parse_anchors(captures)
        .select("page_id", "url", "anchors")
        .distinct()
        .selectExpr("page_id", "url", "posexplode(anchors) AS (position, link)")
        .selectExpr("page_id", "url", "position", "link.*")
        .withColumn("target", resolve_url(col("url"), col("href")))
        .select("page_id", "position", "href", "target", "anchor")
    )
