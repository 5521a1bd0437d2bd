"""Extraction metrics for captured pages, per search and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from hirelake.functions.urls import resolve_url
from hirelake.pages.extraction import CARD_IS_READABLE
from hirelake.pages.parsing import parse_pages


def compute_search_yields(captures: DataFrame) -> DataFrame:
    """Count listing pages, cards, valid cards and distinct links per site, search term and day."""
    pages = parse_pages(captures.filter("kind = 'listing'")).selectExpr(
        "page_id",
        "url",
        "source",
        "coalesce(term, '') AS term",
        "to_date(captured_at) AS day",
        f"transform(cards, card -> IF({CARD_IS_READABLE}, card.href, NULL)) AS hrefs",
    )
    link = when(isnotnull("href"), resolve_url(col("url"), col("href")))
    return (
        pages.distinct()
        .selectExpr("*", "posexplode_outer(hrefs) AS (position, href)")
        .groupBy("source", "term", "day", link.alias("link"))
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS pages"),
            expr("count(position) AS cards_found"),
            expr("count(href) AS cards_accepted"),
        )
        .groupBy("source", "term", "day")
        .agg(
            expr("sum(pages) AS pages"),
            expr("sum(cards_found) AS cards_found"),
            expr("sum(cards_accepted) AS cards_accepted"),
            expr("count(link) AS links"),
        )
    )


def detect_layout_drift(captures: DataFrame) -> DataFrame:
    """Compare the daily extraction rate of non-empty pages with prior days, per site and page kind."""
    day_window = Window.partitionBy("source", "kind").orderBy("day")
    prior_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        parse_pages(captures.filter("html != ''"))
        .selectExpr(
            "page_id",
            "source",
            "kind",
            "to_date(captured_at) AS day",
            f"description IS NOT NULL OR exists(cards, card -> {CARD_IS_READABLE}) AS gave_data",
        )
        .distinct()
        .groupBy("source", "kind", "day")
        .agg(expr("count(*) AS pages"), expr("count_if(gave_data) AS productive"))
        .withColumns(
            {
                "rate": expr("productive / pages"),
                "baseline": F.sum("productive").over(prior_days)
                / F.sum("pages").over(prior_days),
            }
        )
        .withColumn("drift", expr("coalesce(rate < baseline / 2, false)"))
    )
