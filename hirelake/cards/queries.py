"""Entry points that read the listing cards."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.cards import details, duplicates, posting_dates
from hirelake.cards.free_form_dates import parse_free_form_card_dates
from hirelake.sources.inputs import read_input


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_cards")


def parse_russian_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Russian posting dates such as '5 октября' or 'вчера'."""
    return posting_dates.parse_russian_card_dates(_read_cards(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Russian or English posting dates and format them for export (1970-01-01 if unknown)."""
    return posting_dates.build_export_dates(_read_cards(spark, data_dir))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posting dates on a best-effort basis when the language and format are unknown."""
    return parse_free_form_card_dates(_read_cards(spark, data_dir))


def settle_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all collectors' date texts, which change daily, into one posting date per vacancy."""
    extra_cards = read_input(spark, data_dir, "extra_cards")
    return posting_dates.reconcile_posting_dates(
        _read_cards(spark, data_dir).union(extra_cards)
    )


def distinct_daily_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each day's cards across search terms."""
    return duplicates.distinct_cards(_read_cards(spark, data_dir))


def last_card_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received card for each vacancy."""
    return duplicates.get_last_received_cards(_read_cards(spark, data_dir))


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies double-counted because URLs differ in tracking parameters, case or slashes."""
    return duplicates.find_link_variants(_read_cards(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that advertise the same job, so job seekers can be shown it only once."""
    fetches, sites = (
        read_input(spark, data_dir, name) for name in ("detail_texts", "sites")
    )
    return duplicates.find_duplicate_postings(
        _read_cards(spark, data_dir), fetches, sites
    )


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure result overlap between pairs of search terms to identify redundant terms."""
    return duplicates.compute_term_overlap(_read_cards(spark, data_dir))


def enrich_with_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listed vacancy with the latest content of its detail page."""
    fetches = read_input(spark, data_dir, "detail_texts")
    return details.with_descriptions(_read_cards(spark, data_dir), fetches)


def detail_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the detail pages to fetch next: never fetched, failed, or over a week old."""
    fetches = read_input(spark, data_dir, "detail_texts")
    return details.build_fetch_queue(_read_cards(spark, data_dir), fetches)
