"""Entry points that read the captured pages."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.sizing import repartition_if_small
from hirelake.pages import extraction, yields
from hirelake.pages.parsing import parse_pages, small_page_transfers
from hirelake.session import new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.table import Table


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "captures"))


def social_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vacancies from the social site's search pages: link, name, location and hiring unit."""
    return extraction.extract_site_cards(_read_captures(spark, data_dir), "social")


def bank_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vacancies from the bank's search pages, including the unparsed posting date."""
    return extraction.extract_site_cards(_read_captures(spark, data_dir), "bank")


def fintech_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vacancies from the fintech site's listing, including the advertised seniority."""
    return extraction.extract_site_cards(_read_captures(spark, data_dir), "fintech")


def portal_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vacancies from the portal's search pages, which show only a link and a hiring unit."""
    return extraction.extract_site_cards(_read_captures(spark, data_dir), "portal")


def detail_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from each detail page, plus the name and tags for the portal."""
    pages = parse_pages(_read_captures(spark, data_dir).filter("kind = 'detail'"))
    return extraction.detail_fields(pages).distinct()


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link on each page, with its anchor text and absolute URL."""
    return extraction.links(_read_captures(spark, data_dir))


def extraction_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages and cards that failed extraction to ``quarantine_pages``, with the reason."""
    output_dir = output_dir or new_scratch_dir(spark, "rejects")
    rejects = extraction.extract_rejects(parse_pages(_read_captures(spark, data_dir)))
    with small_page_transfers(spark):
        return Table(spark, f"{output_dir}/quarantine_pages").replace(rejects)


def cards_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, cards and distinct links per search and day."""
    return yields.compute_search_yields(_read_captures(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a site's extraction rate fell below half its baseline, suggesting a redesign."""
    return yields.detect_layout_drift(_read_captures(spark, data_dir))
