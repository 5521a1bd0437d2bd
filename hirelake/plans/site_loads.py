"""Full loads from captured pages into one table per site."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.collection.planning import filter_planned_captures
from hirelake.functions.dates import RUSSIAN_OR_ENGLISH_FORMATS, parse_date
from hirelake.operators.sizing import repartition_if_small
from hirelake.plans import site_runs
from hirelake.session import new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.raw import Field, align_by_position, raw_table
from hirelake.sources.settings import parse_live_json_terms
from hirelake.sources.table import Table

RAW_SITES = ["social", "bank", "fintech"]
LEGACY_SITES = ["social", "bank"]
LEGACY_FIELDS = (
    Field("link", "string"),
    Field("name", "string", "''"),
    Field("location", "string", "''"),
    Field("company", "string", "''"),
    Field("date", "string", "''"),
    Field("date_of_download", "date"),
)


def _read_planned_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = parse_live_json_terms(read_input(spark, data_dir, "config_files"))
    return filter_planned_captures(
        repartition_if_small(read_input(spark, data_dir, "captures")), terms
    )


def initial_raw_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the warehouse by rebuilding ``raw_<site>`` for the configured professions.

    Each distinct card per day becomes the first version of an open vacancy, with its description
    as of that day. Rejected records and row counts are written to ``initial_load``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "initial-load")
    sites = read_input(spark, data_dir, "sites")

    def transform(pages: DataFrame) -> DataFrame:
        cards = site_runs.with_details(site_runs.deduplicate_run_cards(pages), pages)
        return site_runs.as_raw_rows(cards, sites)

    def write(source: str, df: DataFrame) -> DataFrame:
        return raw_table(spark, f"{output_dir}/raw_{source}").replace(df).drop("ym")

    captures = _read_planned_captures(spark, data_dir)
    return site_runs.load_sites(
        captures, RAW_SITES, f"{output_dir}/initial_load", transform, write
    )


def legacy_two_site_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six-column ``legacy_<site>`` tables for consumers of the legacy schema.

    The tables have no descriptions or versions and store the date as a string. For each day, the
    social site keeps all distinct cards, while the bank keeps only the latest card per link.
    Rejected records and row counts are written to ``legacy_load``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "legacy-load")

    def transform(pages: DataFrame) -> DataFrame:
        social_cards = site_runs.deduplicate_run_cards(
            pages.filter("source = 'social'")
        )
        bank_cards = site_runs.get_latest_run_cards(pages.filter("source = 'bank'"))
        posted_date = parse_date(
            "date_text", "date_of_download", RUSSIAN_OR_ENGLISH_FORMATS
        ).alias("posted")
        return social_cards.unionByName(bank_cards).select(
            "source",
            "link",
            "name",
            "location",
            "company",
            posted_date,
            "date_of_download",
        )

    def write(source: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{output_dir}/legacy_{source}", order_by=["link"])
        return table.replace(align_by_position(df, LEGACY_FIELDS))

    listings = _read_planned_captures(spark, data_dir).filter("kind = 'listing'")
    return site_runs.load_sites(
        listings, LEGACY_SITES, f"{output_dir}/legacy_load", transform, write
    )
