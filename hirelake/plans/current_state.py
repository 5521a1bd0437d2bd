"""Incrementally maintain a materialized table of the log's current rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.history.versions import current_rows
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import new_scratch_dir
from hirelake.sources.arrivals import unread_rows
from hirelake.sources.inputs import read_input
from hirelake.sources.raw import raw_table, with_download_month
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY

INCREMENTAL_SINCE = date(2024, 11, 1)


def refresh_current_state(
    table: Table, log: DataFrame, new_rows: DataFrame, position: object = None
) -> None:
    """Recompute and upsert the vacancies that appear in ``new_rows``, a subset of ``log``.

    Each vacancy's full history is used, because a cancel row can restore an older version. This
    also makes the refresh idempotent.
    """
    if not table.exists():
        table.replace(with_download_month(current_rows(log)), position=position)
        return
    affected_keys = broadcast_if_small(new_rows.select(*VACANCY_KEY).distinct())
    updates = current_rows(log.join(affected_keys, VACANCY_KEY, "left_semi"))
    table.upsert(with_download_month(updates), affected_keys, position=position)


def diff_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each vacancy as inserted, deleted, updated or unchanged between two snapshots."""
    action = """
        CASE WHEN old_row_id IS NULL THEN 'inserted'
             WHEN row_id IS NULL THEN 'deleted'
             WHEN row_id != old_row_id THEN 'updated'
             ELSE 'unchanged' END AS action"""
    return (
        before.selectExpr(
            *VACANCY_KEY, "row_id AS old_row_id", "version AS old_version"
        )
        .join(after, VACANCY_KEY, "full")
        .selectExpr(
            *VACANCY_KEY,
            action,
            "old_version",
            "version AS new_version",
            "name",
            "status",
        )
    )


def core_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = INCREMENTAL_SINCE,
) -> DataFrame:
    """Apply new log rows to ``current_state`` and return the resulting action for each vacancy.

    If the table doesn't exist yet, it is initialized from the rows inserted before ``since``.
    Later runs detect new rows by file, regardless of insertion time. Processed files are
    tracked in ``current_state_files``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "current-state")
    log = read_input(spark, data_dir, "raw_vacancies")
    table = raw_table(spark, f"{output_dir}/current_state")
    with unread_rows(log, f"{table.path}_files") as new_rows:
        if not table.exists():
            is_before_cutoff = col("inserted_at") < lit(since).cast("timestamp_ntz")
            table.replace(
                with_download_month(current_rows(log.filter(is_before_cutoff)))
            )
            new_rows = log.filter(~is_before_cutoff)
        before = table.read()
        refresh_current_state(table, log, new_rows)
    return diff_states(before, table.read())
