"""Build the versioned log, core table and standard marts from captured pages alone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from hirelake.history.snapshots import (
    is_on_or_after_first_day,
    is_on_site_days,
    collect_site_days,
)
from hirelake.marts.core import build_core_rows
from hirelake.operators.latest import fill_as_of, latest
from hirelake.operators.sizing import broadcast_if_small, repartition_if_small
from hirelake.pages.extraction import (
    detail_fields,
    extract_valid_cards,
    extract_rejects,
)
from hirelake.pages.parsing import parse_pages, small_page_transfers
from hirelake.plans.core_layer import core_table, refresh_core
from hirelake.plans.layers import build_layers
from hirelake.plans.log_storage import log_table
from hirelake.plans.mart_layer import publish_standard_marts
from hirelake.plans.site_runs import with_default_company
from hirelake.plans.snapshot_merge import merge_observations, get_last_merged_days
from hirelake.session import run_concurrently, staging, new_scratch_dir
from hirelake.sources.arrivals import fingerprint_inputs, unread_rows
from hirelake.sources.inputs import SCHEMAS, read_input, read_lexicon
from hirelake.sources.journal import Journal
from hirelake.sources.table import Table, create_empty_df
from hirelake.vacancy import PAGE_CARD_ORDER, PAGE_ORDER, VACANCY_KEY

TRACKED_COLUMNS = ["name", "location", "level", "company", "description", "tags"]

_VACANCY_DAY_KEY = [*VACANCY_KEY, "day"]


def _parsed_table(spark: SparkSession, folder: str, name: str) -> Table:
    return Table(spark, f"{folder}/{name}", partition_by=["day"], order_by=["link"])


def _store_pages(captures: DataFrame, folder: str) -> DataFrame:
    """Parse and store new capture files. Rows repeated by a restart are deduplicated on merge."""
    spark = captures.sparkSession

    def append_daily(name: str, df: DataFrame, order_by: list[str]) -> DataFrame:
        daily = latest(
            df.withColumn("day", to_date("captured_at")), _VACANCY_DAY_KEY, order_by
        )
        return _parsed_table(spark, folder, name).append(daily)

    with unread_rows(captures, f"{folder}/parsed_files") as new_captures, staging(
        spark
    ) as stage:
        with small_page_transfers(spark):
            pages = stage(parse_pages(repartition_if_small(new_captures)))
        cards = extract_valid_cards(pages).drop("term", "date_of_download")
        details = detail_fields(pages).filter("description IS NOT NULL")
        rejected = extract_rejects(pages)
        quarantine = Table(spark, f"{folder}/quarantine")
        return run_concurrently(
            spark,
            partial(append_daily, "page_cards", cards, PAGE_CARD_ORDER),
            partial(append_daily, "page_details", details, PAGE_ORDER),
            partial(quarantine.upsert, rejected, rejected.select("page_id").distinct()),
        )[0]


def _merge_pages(log: Table, sites: DataFrame, folder: str) -> DataFrame:
    """Merge parsed pages into the log, starting from each site's last merged day.

    That day is included because it may have been incomplete. If late rows have been stored for
    earlier days, all days are reprocessed.
    """
    if not log.exists():
        schema_ddl = f"{SCHEMAS['raw_vacancies']}, tags string, ym int"
        log.replace(create_empty_df(log.spark, StructType.fromDDL(schema_ddl)))
    cards = _parsed_table(log.spark, folder, "page_cards").read()
    details_table = _parsed_table(log.spark, folder, "page_details")
    stored_rows = cards.select("source", "day")
    watermarks = get_last_merged_days(log)
    stored_rows = stored_rows.union(details_table.read().select("source", "day"))
    merged_count = (log.position() or {}).get("earlier_rows")
    has_late_data = (
        watermarks
        and stored_rows.filter(~is_on_or_after_first_day("day", watermarks)).count()
        != merged_count
    )
    days = collect_site_days(
        cards
        if has_late_data
        else cards.filter(is_on_or_after_first_day("day", watermarks))
    )
    new_watermarks = watermarks | {
        source: site_days[-1] for source, site_days in days.items()
    }
    earlier_count = stored_rows.filter(
        ~is_on_or_after_first_day("day", new_watermarks)
    ).count()
    cards = latest(
        cards.filter(is_on_site_days("day", days)), _VACANCY_DAY_KEY, PAGE_CARD_ORDER
    )
    vacancy_keys = broadcast_if_small(cards.select(*VACANCY_KEY).distinct())
    details = details_table.read(matching=vacancy_keys)
    details = latest(details, _VACANCY_DAY_KEY, PAGE_ORDER).withColumnRenamed(
        "name", "detail_name"
    )
    enriched_cards = fill_as_of(
        cards.drop(*PAGE_CARD_ORDER), details.drop(*PAGE_ORDER), VACANCY_KEY, "day"
    ).selectExpr("* EXCEPT (name, detail_name)", "coalesce(detail_name, name) AS name")
    observations = with_default_company(enriched_cards, sites).fillna(
        "", TRACKED_COLUMNS
    )
    baseline = log.read().limit(0) if has_late_data else None
    return merge_observations(
        log, observations, days, TRACKED_COLUMNS, baseline, earlier_rows=earlier_count
    )


def pages_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse in ``from_pages`` from the captures and return its core table.

    A vacancy gets a new version in ``raw_log`` whenever a day's pages show that it opened, changed,
    closed or reopened, including changes to its description or tags. ``core`` is built from the
    log, with tags included in its stack, and ``standard_marts`` is built from ``core``. Pages and
    cards that cannot be parsed go to ``quarantine``.

    Only new files are parsed, and the log does not depend on how days are batched into runs. The
    log is append-only, so late pages for a day before their site's last merged day append rows
    that cancel the incorrect versions and add the corrected ones.
    """
    folder = f"{output_dir or new_scratch_dir(spark, 'page-warehouse')}/from_pages"
    captures, sites = (
        read_input(spark, data_dir, name) for name in ("captures", "sites")
    )
    log = log_table(spark, folder)
    core = core_table(spark, folder)
    lexicon = read_lexicon(spark, data_dir)

    def classify(current: DataFrame, changed_keys: DataFrame | None) -> DataFrame:
        return build_core_rows(current, lexicon)

    layers = {
        "pages": lambda: _store_pages(captures, folder),
        "raw": lambda: _merge_pages(log, sites, folder),
        "core": lambda: refresh_core(
            core, log, classify, fingerprint_inputs(lexicon.entries)
        ),
        "mart": lambda: publish_standard_marts(core.read(), folder),
    }
    input_fingerprint = fingerprint_inputs(captures, sites, lexicon.entries)
    build_layers(layers, Journal(spark, f"{folder}/layers"), input_fingerprint)
    return core.read()
