"""Streaming jobs that keep the warehouse tables up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.text import drop_semicolons
from hirelake.operators.upsert import upsert_summary_rows
from hirelake.pages.extraction import extract_rejects
from hirelake.pages.parsing import parse_pages, small_page_transfers
from hirelake.plans import current_state
from hirelake.plans.site_runs import VACANCY_RUN_KEY, get_latest_run_cards
from hirelake.session import checkpoint_rows, run_concurrently, new_scratch_dir
from hirelake.sources.inputs import stream_input
from hirelake.sources.raw import align_by_name, raw_table, with_download_month
from hirelake.sources.table import Table
from hirelake.streaming.batches import (
    append_new,
    append_once,
    is_batch_pending,
    run_foreach_batch,
)
from hirelake.vacancy import VACANCY_KEY, VERSION_KEY


def stream_page_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append vacancies to ``raw_live`` as captured pages arrive, once per vacancy and day.

    Unparseable pages and cards go to ``quarantine_live``, also deduplicated.
    """
    output_dir = output_dir or new_scratch_dir(spark, "page-stream")
    raw_live_table = Table(
        spark, f"{output_dir}/raw_live", ["ym", "date_of_download"], order_by=["link"]
    )
    quarantine_table = Table(spark, f"{output_dir}/quarantine_live", ["day"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pages = checkpoint_rows(batch)
        cards = with_download_month(
            align_by_name(get_latest_run_cards(pages).drop("date_text"))
        )
        rejected = extract_rejects(pages, "to_date(captured_at) AS day")
        run_concurrently(
            spark,
            partial(append_new, raw_live_table, cards, VACANCY_RUN_KEY, batch_id),
            partial(
                append_new,
                quarantine_table,
                rejected,
                ["page_id", "position"],
                batch_id,
            ),
        )

    listings = stream_input(spark, data_dir, "captures").filter("kind = 'listing'")
    with small_page_transfers(spark):
        run_foreach_batch(
            parse_pages(listings),
            process_batch,
            f"{raw_live_table.path}/_checkpoint",
            every_seconds,
        )
    return raw_live_table.read().selectExpr(
        *VACANCY_RUN_KEY,
        "name",
        "location",
        "level",
        "company",
        "status",
        "version",
        "sign",
    )


def stream_current_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``current_live`` as the current state of all log rows received so far.

    The log is retained in ``arrived_log`` because a later cancellation may restore an old version.
    """
    output_dir = output_dir or new_scratch_dir(spark, "log-stream")
    log_table = raw_table(spark, f"{output_dir}/arrived_log")
    current_table = raw_table(spark, f"{output_dir}/current_live")
    columns = [
        *VERSION_KEY,
        "row_id",
        "name",
        "location",
        "company",
        "salary",
        "status",
        "date_closed",
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(log_table, with_download_month(batch), batch_id)
        if is_batch_pending(current_table, batch_id):
            current_state.refresh_current_state(
                current_table, log_table.read(), batch, position=batch_id
            )

    log = stream_input(spark, data_dir, "raw_vacancies")
    log = log.select(*columns, "date_of_download", "sign")
    run_foreach_batch(
        log, process_batch, f"{current_table.path}/_checkpoint", every_seconds
    )
    return current_table.read().selectExpr(*columns)


def _aggregate_by_vacancy_day(events: DataFrame) -> DataFrame:
    return events.groupBy(*VACANCY_KEY, "day").agg(
        expr("max(listed) AS listed"), expr("max(detail) AS detail")
    )


def stream_enrich_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Enrich each vacancy listed on a given day with its latest successful fetch of that day.

    Both streams upsert one row per vacancy and day in ``enriched_days``, so arrival order doesn't
    matter and there is no many-to-many fan-out between cards and fetches.
    """
    output_dir = output_dir or new_scratch_dir(spark, "enrich-stream")
    table = Table(spark, f"{output_dir}/enriched_days", ["day"], order_by=["link"])
    cards = select_cards_with_links(
        stream_input(spark, data_dir, "listing_cards"), "true AS listed"
    )
    fetches = (
        stream_input(spark, data_dir, "detail_texts")
        .filter("description IS NOT NULL")
        .withColumn("description", drop_semicolons("description"))
        .selectExpr(
            *VACANCY_KEY,
            "to_date(fetched_at) AS day",
            "struct(fetched_at, fetch_id, description) AS detail",
        )
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            upsert_summary_rows(
                table,
                events,
                [*VACANCY_KEY, "day"],
                _aggregate_by_vacancy_day,
                batch_id,
            )

    events = cards.unionByName(fetches, allowMissingColumns=True)
    run_foreach_batch(events, process_batch, f"{table.path}/_checkpoint", every_seconds)
    return (
        table.read()
        .filter("listed")
        .selectExpr(
            *VACANCY_KEY,
            "day",
            "detail.fetch_id",
            "coalesce(detail.description, '') AS description",
        )
    )
