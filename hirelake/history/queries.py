"""Query entry points for the version log and daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.history import reposts, snapshots, versions
from hirelake.session import new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.raw import RAW_COLUMNS, raw_table, with_download_month


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_vacancies")


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_cards")


def collapse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the log's state and cancel rows and return the live versions."""
    return versions.get_live_versions(_read_log(spark, data_dir).drop("inserted_at"))


def open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each open vacancy."""
    columns = [
        name for name in RAW_COLUMNS if name not in ("status", "date_closed", "sign")
    ]
    return versions.get_open_rows(_read_log(spark, data_dir)).selectExpr(*columns)


def month_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's recorded state as of every month end, to reproduce past reports."""
    return versions.get_month_end_rows(
        _read_log(spark, data_dir), ["status", "name", "salary"]
    )


def version_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's change history: one row per changed field, with old and new values."""
    return versions.compute_field_changes(_read_log(spark, data_dir))


def version_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log for load errors, such as missing cancel rows and duplicate inserts."""
    return versions.audit_version_log(_read_log(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each vacancy to earlier postings of the same job, back to the original."""
    return reposts.build_repost_chains(
        versions.current_rows(_read_log(spark, data_dir))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each site's two latest snapshots to find new, existing and closed vacancies."""
    return snapshots.diff_latest_snapshots(_read_cards(spark, data_dir))


def vacancy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's listing status and its closing date, if any."""
    return snapshots.compute_vacancy_statuses(_read_cards(spark, data_dir))


def presence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each vacancy was continuously listed."""
    return snapshots.compute_presence_periods(_read_cards(spark, data_dir))


def confirmed_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closures confirmed by the vacancy's absence from a complete snapshot."""
    return snapshots.find_confirmed_closures(_read_cards(spark, data_dir))


def version_log_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the version log from snapshots alone, e.g. for disaster recovery."""
    output_dir = output_dir or new_scratch_dir(spark, "replay")
    log = with_download_month(
        snapshots.rebuild_version_log(_read_cards(spark, data_dir))
    )
    return raw_table(spark, f"{output_dir}/replayed_log").replace(log).drop("ym")
