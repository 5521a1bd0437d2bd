"""Entry points for pipeline monitoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import is_on_days, year_month
from hirelake.monitoring import loads, sketches, task_logs
from hirelake.session import checkpoint_rows, new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.table import Table


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_cards")


def _overwrite_days(daily_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table's rows for the days in ``daily_df`` and return the full table."""
    daily_df = checkpoint_rows(daily_df.withColumn("ym", year_month("day")))
    table = Table(daily_df.sparkSession, path, partition_by=["ym"])
    table.upsert(daily_df, touched=daily_df.select("day").distinct())
    return table.read().drop("ym")


def load_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Compute and store daily card load metrics. Reprocessing a day overwrites its metrics."""
    output_dir = output_dir or new_scratch_dir(spark, "load-metrics")
    cards = _read_cards(spark, data_dir).filter(is_on_days("seen_at", days))
    return _overwrite_days(
        loads.compute_daily_metrics(cards), f"{output_dir}/load_metrics"
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's daily snapshot completeness and the age of its last healthy snapshot."""
    return loads.compute_snapshot_health(_read_cards(spark, data_dir))


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report description coverage and fetch latency for new vacancies per source and day."""
    details, raw_log = (
        read_input(spark, data_dir, name) for name in ("detail_texts", "raw_vacancies")
    )
    return loads.compute_description_delays(
        _read_cards(spark, data_dir), details, raw_log
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of raw log columns per source and month."""
    return loads.profile_columns(read_input(spark, data_dir, "raw_vacancies"))


def parse_task_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse collector logs into structured entries, including their stack traces.

    Lines that precede their run's first entry are written to ``quarantine_lines``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "task-logs")
    lines = read_input(spark, data_dir, "task_logs")
    continuation_lines = checkpoint_rows(task_logs.get_continuation_lines(lines))
    orphan_lines = continuation_lines.filter("head_id IS NULL").drop("head_id")
    Table(spark, f"{output_dir}/quarantine_lines").replace(orphan_lines)
    return task_logs.entries(lines, continuation_lines)


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each collector run's outcome from its logs, since tasks exit cleanly even on errors."""
    return task_logs.summarize_runs(read_input(spark, data_dir, "task_logs"))


def approx_distinct_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Store HyperLogLog sketches per source and day, and use them to estimate vacancy counts."""
    output_dir = output_dir or new_scratch_dir(spark, "link-sketches")
    cards = _read_cards(spark, data_dir).filter(is_on_days("seen_at", days))
    stored_sketches = _overwrite_days(
        sketches.build_daily_link_sketches(cards), f"{output_dir}/link_sketches"
    )
    return sketches.estimate_distinct_links(stored_sketches)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that account for a large share of search results, such as pinned listings."""
    return sketches.find_frequent_titles(_read_cards(spark, data_dir))
