"""Plan searches and measure their coverage by captured pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit, when

from hirelake.functions.urls import build_search_url
from hirelake.operators.sizing import broadcast_if_small
from hirelake.pages.layouts import SITES_WITHOUT_SEARCH
from hirelake.sources.settings import parse_live_csv_terms, parse_live_json_terms


def build_work_list(sites: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per site and distinct search term, with its search URL.

    A site without search gets one row, with an empty term and its base URL. Each settings file is
    itself stored as a single value, so the terms are small enough to collect into one array.
    """
    all_terms = terms.agg(collect_set("term")).scalar()
    has_search = ~col("source").isin(SITES_WITHOUT_SEARCH)
    url = when(has_search, build_search_url("base_url", "term")).otherwise(
        col("base_url")
    )
    return (
        sites.withColumn("terms", when(has_search, all_terms))
        .withColumn("term", expr("explode(coalesce(terms, array('')))"))
        .select("source", "term", url.alias("search_url"))
    )


def build_live_work_list(sites: DataFrame, config_files: DataFrame) -> DataFrame:
    """Build the work list from the terms in the live CSV and JSON settings files."""
    return build_work_list(
        sites,
        parse_live_csv_terms(config_files).union(parse_live_json_terms(config_files)),
    )


def filter_planned_captures(captures: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop captured search result pages whose term is not in ``terms``."""
    planned_terms = broadcast_if_small(
        terms.distinct().withColumn("planned", lit(True))
    )
    is_exempt = (col("kind") != "listing") | col("source").isin(SITES_WITHOUT_SEARCH)
    return captures.join(planned_terms, "term", "left").filter(
        col("planned") | is_exempt
    )


def compute_search_coverage(searches: DataFrame, captures: DataFrame) -> DataFrame:
    """Count total and failed pages for each planned search and each day of the capture period."""
    date_range = captures.selectExpr(
        "sequence(to_date(min(captured_at)), to_date(max(captured_at)))"
    )
    page_counts = (
        captures.filter("kind = 'listing'")
        .selectExpr(
            "page_id",
            "source",
            "coalesce(term, '') AS term",
            "to_date(captured_at) AS day",
            "coalesce(html = '', true) AS failed",
        )
        .distinct()
        .groupBy("source", "term", "day")
        .agg(expr("count(*) AS pages"), expr("count_if(failed) AS failed_pages"))
    )
    return (
        searches.select("source", "term", explode(date_range.scalar()).alias("day"))
        .join(page_counts, ["source", "term", "day"], "left")
        .fillna(0)
        .withColumn("covered", expr("pages > failed_pages"))
    )
