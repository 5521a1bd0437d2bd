"""Shared steps for loads from captured pages. A run consists of one day's pages."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from hirelake.functions.dates import RUSSIAN_FORMATS, parse_date
from hirelake.operators.latest import fill_as_of, join_as_of, latest
from hirelake.operators.sizing import broadcast_if_small
from hirelake.pages.extraction import (
    detail_fields,
    extract_valid_cards,
    extract_rejects,
)
from hirelake.pages.layouts import CARD_FIELDS
from hirelake.pages.parsing import parse_pages, small_page_transfers
from hirelake.session import run_concurrently, staged
from hirelake.sources.journal import Journal
from hirelake.sources.raw import RAW_COLUMNS, align_by_name, with_download_month
from hirelake.sources.table import Table
from hirelake.vacancy import PAGE_CARD_ORDER, PAGE_ORDER, VACANCY_KEY

log = logging.getLogger(__name__)

VACANCY_RUN_KEY = [*VACANCY_KEY, "date_of_download"]

Transform = Callable[[DataFrame], DataFrame]


class SiteLoadError(Exception):
    """Raised when some site writes fail. The rest are written, and the report lists both."""


def deduplicate_run_cards(pages: DataFrame) -> DataFrame:
    """Return the distinct cards per site and run. A link repeats if its fields differ."""
    return (
        extract_valid_cards(pages).selectExpr(*VACANCY_RUN_KEY, *CARD_FIELDS).distinct()
    )


def get_latest_run_cards(pages: DataFrame) -> DataFrame:
    """Return the latest card per vacancy and run."""
    cards = extract_valid_cards(pages).drop("term")
    return latest(cards, VACANCY_RUN_KEY, PAGE_CARD_ORDER).drop(*PAGE_CARD_ORDER)


def with_details(
    cards: DataFrame, pages: DataFrame, one_per_run: bool = False
) -> DataFrame:
    """Add description, tags and name from the latest valid detail page as of each card's run.

    Set ``one_per_run`` to avoid a join when each vacancy has at most one card per run.
    """
    as_of_lookup = fill_as_of if one_per_run else join_as_of
    details = (
        detail_fields(pages)
        .filter("description IS NOT NULL")
        .withColumnRenamed("name", "detail_name")
        .withColumn("date_of_download", to_date("captured_at"))
    )
    history = latest(details, VACANCY_RUN_KEY, PAGE_ORDER).drop(*PAGE_ORDER)
    return as_of_lookup(cards, history, VACANCY_KEY, "date_of_download").selectExpr(
        "* EXCEPT (name, detail_name)", "coalesce(detail_name, name) AS name"
    )


def with_default_company(cards: DataFrame, sites: DataFrame) -> DataFrame:
    """Fill null ``company`` values with the site's default company."""
    defaults = broadcast_if_small(sites.select("source", "default_company"))
    return cards.join(defaults, "source", "left").selectExpr(
        "* EXCEPT (company, default_company)",
        "coalesce(company, default_company) AS company",
    )


def as_raw_rows(cards: DataFrame, sites: DataFrame) -> DataFrame:
    """Convert cards to first-version raw rows. Missing or invalid dates default to the run date."""
    dated_cards = with_default_company(cards, sites).withColumn(
        "date_created", parse_date("date_text", "date_of_download", RUSSIAN_FORMATS)
    )
    shared_columns = [name for name in dated_cards.columns if name in RAW_COLUMNS]
    return with_download_month(align_by_name(dated_cards.selectExpr(*shared_columns)))


def parse_and_quarantine_pages(
    captures: DataFrame, sources: Sequence[str], load_dir: str, action: Transform
) -> DataFrame:
    """Parse the sites' captures once, then run ``action`` on the pages and quarantine rejects.

    Only the partitions for ``sources`` are overwritten in ``<load_dir>/quarantine``.
    """
    spark = captures.sparkSession
    site_captures = captures.filter(col("source").isin(*sources))
    with small_page_transfers(spark):
        pages = staged(parse_pages(site_captures), partition_by="kind")
    quarantine = Table(spark, f"{load_dir}/quarantine", partition_by=["source"])
    write_rejects = partial(
        quarantine.replace_partitions, extract_rejects(pages), sources
    )
    return run_concurrently(spark, partial(action, pages), write_rejects)[0]


def load_sites(
    captures: DataFrame,
    sources: Sequence[str],
    load_dir: str,
    transform: Transform,
    write: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the parsed pages of all ``sources`` and ``write`` each site's rows.

    Sites are written independently, and each site's outcome and row count are recorded in
    ``<load_dir>/report``. Returns the written rows with a ``source`` column.
    """
    spark = captures.sparkSession
    stage_by_site = partial(staged, partition_by="source")
    df = parse_and_quarantine_pages(
        captures, sources, load_dir, lambda pages: stage_by_site(transform(pages))
    )
    written = {}

    def try_write_site(source: str) -> dict:
        try:
            written[source] = write(
                source, df.filter(col("source") == source).drop("source")
            )
            return {"outcome": "ok", "rows": written[source].count()}
        except Exception as error:
            log.exception("could not write %s", source)
            return {"outcome": "failed", "error": str(error)}

    outcomes = run_concurrently(
        spark, *(partial(try_write_site, source) for source in sources)
    )
    report = dict(zip(sources, outcomes))
    Journal(spark, f"{load_dir}/report").add(report)
    log.info("rows per site after duplicate removal: %s", report)
    failed = [source for source in sources if report[source]["outcome"] == "failed"]
    if failed:
        raise SiteLoadError(
            f"could not write {', '.join(failed)}; see {load_dir}/report"
        )
    site_dfs = (
        written[source].select(lit(source).alias("source"), "*") for source in sources
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), site_dfs
    )
