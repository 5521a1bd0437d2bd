"""Merge site snapshots into the versioned log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.cards.duplicates import deduplicate_daily_cards
from hirelake.functions.dates import RUSSIAN_FORMATS, parse_date
from hirelake.history.merging import compute_log_changes, compute_log_corrections
from hirelake.history.snapshots import (
    SiteDays,
    get_latest_snapshot_days,
    is_on_site_days,
)
from hirelake.pages.layouts import CARD_FIELDS
from hirelake.plans.log_storage import append_to_log, stored_log
from hirelake.session import checkpoint_rows, new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.raw import RAW_FIELDS, TAGS_FIELD, align_by_name
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY


def get_last_merged_days(log: Table) -> dict[str, date]:
    """Return each site's watermark: the last snapshot day merged into the log."""
    days = (log.position() or {}).get("merged_days", {})
    return {source: date.fromisoformat(day) for source, day in days.items()}


def merge_observations(
    log: Table,
    observations: DataFrame,
    days: SiteDays,
    tracked_columns: list[str],
    baseline: DataFrame | None = None,
    **progress: object,
) -> DataFrame:
    """Append the changes from daily observations and update the watermarks in the same commit.

    If ``baseline`` (the log as it was before ``days``) is given, replay the observations on top of
    it and append corrections for the versions that differ from the stored log.
    """
    posted_date = parse_date("date_text", "day", RUSSIAN_FORMATS)
    dated = observations.withColumn("date_created", posted_date).drop("date_text")
    watermarks = get_last_merged_days(log) | {
        source: site_days[-1] for source, site_days in days.items()
    }
    changes = compute_log_changes(
        log.read() if baseline is None else baseline, dated, days, tracked_columns
    )
    if baseline is not None:
        changes = align_by_name(changes, (*RAW_FIELDS, TAGS_FIELD)).withColumn(
            "row_id", lit(0)
        )
        expected_log = baseline.filter(col("source").isin(list(days)))
        expected_log = checkpoint_rows(
            expected_log.unionByName(changes, allowMissingColumns=True)
        )
        changes = compute_log_corrections(log.read(), expected_log)
    return append_to_log(log, changes, merged_days=watermarks, **progress)


def merge_cards(
    log: Table, cards: DataFrame, days: SiteDays, baseline: DataFrame | None = None
) -> DataFrame:
    """Merge the snapshots for ``days``. A change of name or location creates a new version."""
    observations = deduplicate_daily_cards(
        cards.filter(is_on_site_days("seen_at", days)), *CARD_FIELDS
    )
    return merge_observations(log, observations, days, ["name", "location"], baseline)


def snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record new, changed and closed vacancies from each site's latest snapshot in ``raw_log``.

    Cancellation rows and their replacements are appended atomically and returned. The merge is
    idempotent: merging the same snapshot again appends nothing.
    """
    log = stored_log(
        spark, data_dir, output_dir or new_scratch_dir(spark, "snapshot-merge")
    )
    cards = read_input(spark, data_dir, "listing_cards")
    return merge_cards(log, cards, get_latest_snapshot_days(cards)).selectExpr(
        *VACANCY_KEY,
        "name",
        "location",
        "status",
        "date_closed",
        "date_of_download",
        "version",
        "sign",
    )
