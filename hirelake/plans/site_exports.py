"""Export captured pages to semicolon-delimited files, one directory per site."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from hirelake.collection.planning import filter_planned_captures, build_work_list
from hirelake.functions.dates import (
    RUSSIAN_OR_ENGLISH_FORMATS,
    UNKNOWN_DATE,
    parse_date,
)
from hirelake.operators.sizing import broadcast_if_small, repartition_if_small
from hirelake.plans import site_runs
from hirelake.session import new_scratch_dir
from hirelake.sources.exports import EXPORT_FORMAT, TEXT_COLUMNS
from hirelake.sources.inputs import read_input
from hirelake.sources.raw import Field, align_by_name
from hirelake.sources.settings import parse_live_csv_terms
from hirelake.sources.table import Table

# Header row of each site's export files.
EXPORT_HEADERS = {
    "social": "link;name;location;company;vacancy_date;date_of_download;description",
    "bank": "link;name;location;company;vacancy_date;date_of_download;description",
    "fintech": "link;name;location;level;company;vacancy_date;date_of_download;description",
    "portal": "link;name;company;tags;description;date_of_download",
}
_ALL_FIELDS = (
    Field("source", "string"),
    *(Field(name, "string", "NULL") for name in TEXT_COLUMNS),
    Field("vacancy_date", "date", "NULL"),
    Field("date_of_download", "date"),
)


def _write_export(export_dir: str, source: str, rows: DataFrame) -> DataFrame:
    """Replace a site's export and archive old files, since external tools read the directory."""
    site_dir = f"{export_dir}/{source}"
    table = Table(
        rows.sparkSession, site_dir, order_by=["link"], file_format=EXPORT_FORMAT
    )
    try:
        return table.replace(
            rows.selectExpr(*EXPORT_HEADERS[source].split(";")).replace("", None)
        )
    finally:
        table.archive_unused(f"{export_dir}_superseded/{source}")


def four_site_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = tuple(EXPORT_HEADERS),
) -> DataFrame:
    """Replace the files in ``exports/<site>`` for consumers who do not use the warehouse.

    The files contain each day's distinct cards for the search terms in the CSV settings, with
    descriptions. Sites that show no posting date get the ``UNKNOWN_DATE`` sentinel. Previous
    exports are archived in ``exports_superseded``.
    """
    if not sources or not set(sources) <= set(EXPORT_HEADERS):
        raise ValueError(
            f"choose sources among {list(EXPORT_HEADERS)}, not {list(sources)}"
        )
    export_dir = f"{output_dir or new_scratch_dir(spark, 'site-export')}/exports"
    sites = read_input(spark, data_dir, "sites")
    terms = parse_live_csv_terms(read_input(spark, data_dir, "config_files"))
    captures = filter_planned_captures(
        repartition_if_small(read_input(spark, data_dir, "captures")), terms
    )

    def transform(pages: DataFrame) -> DataFrame:
        cards = site_runs.with_details(site_runs.deduplicate_run_cards(pages), pages)
        posted_date = parse_date(
            "date_text", "date_of_download", RUSSIAN_OR_ENGLISH_FORMATS
        )
        return site_runs.with_default_company(cards, sites).withColumn(
            "vacancy_date",
            when(isnull("date_text"), UNKNOWN_DATE).otherwise(posted_date),
        )

    write = partial(_write_export, export_dir)
    exported = site_runs.load_sites(
        captures, sorted(set(sources)), export_dir, transform, write
    )
    return align_by_name(exported, _ALL_FIELDS)


def portal_search_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the portal's links and hiring units from listing pages only.

    Pages are filtered by the search URLs built from the terms in the CSV settings. The export
    replaces ``quick_export/portal``; previous files are archived in ``quick_export_superseded``.
    """
    export_dir = f"{output_dir or new_scratch_dir(spark, 'portal-export')}/quick_export"
    portal = read_input(spark, data_dir, "sites").filter("source = 'portal'")
    terms = parse_live_csv_terms(read_input(spark, data_dir, "config_files"))
    search_urls = broadcast_if_small(
        build_work_list(portal, terms).selectExpr("search_url AS url")
    )
    listings = repartition_if_small(read_input(spark, data_dir, "captures")).filter(
        "kind = 'listing'"
    )

    def transform(pages: DataFrame) -> DataFrame:
        return align_by_name(
            site_runs.deduplicate_run_cards(pages).drop("date_text"), _ALL_FIELDS
        )

    matched = listings.join(search_urls, "url", "left_semi")
    write = partial(_write_export, export_dir)
    return site_runs.load_sites(matched, ["portal"], export_dir, transform, write).drop(
        "source"
    )
