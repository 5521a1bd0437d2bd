"""Streaming jobs for live metrics and alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, expr, lit, pmod, struct

from hirelake.functions.dates import year_month
from hirelake.marts.requests import find_matching_cards
from hirelake.monitoring.loads import CARD_IS_LATE
from hirelake.monitoring.task_logs import RUN_FAILED, RUN_FINISHED, parse_header_lines
from hirelake.operators.running import block_id
from hirelake.operators.sizing import distinct_values
from hirelake.operators.upsert import upsert_summary_partitions
from hirelake.session import checkpoint_rows, new_scratch_dir
from hirelake.sources.inputs import read_input, stream_input
from hirelake.sources.table import Table
from hirelake.streaming.batches import (
    append_new,
    is_batch_pending,
    run_foreach_batch,
    with_deduplication,
)
from hirelake.vacancy import VACANCY_KEY

TOO_MANY_ERRORS = "errors >= 3 AND errors * 5 > entries"
STALLED_AFTER = "INTERVAL 1 HOUR"
# Each batch reads only the buckets that contain its runs and links.
RUN_BUCKETS, ALERT_BUCKETS = 256, 32


def _count_in_windows(
    stream: DataFrame,
    id_column: str,
    to_metrics: Callable[[DataFrame], DataFrame],
    aggregations: dict[str, str],
    path: str,
    every_seconds: int | None,
    after_batch: Callable[[DataFrame], object] = lambda metrics: None,
) -> DataFrame:
    """Maintain a table of metrics per site and ``window_start``, deduplicating rows by id.

    ``to_metrics`` computes each row's contribution, and ``aggregations`` maps each metric to its
    aggregate function. ``after_batch`` is called with the updated metrics after each batch.
    """
    spark = stream.sparkSession
    metrics_table = Table(spark, path, ["ym"], order_by=["window_start"])
    seen_ids_table = Table(spark, f"{path}_seen", ["day"], order_by=[id_column])

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{func}({name}) AS {name}") for name, func in aggregations.items()
        )
        return df.groupBy("source", "window_start", "ym").agg(*agg_exprs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(metrics_table, batch_id):
            batch_metrics = to_metrics(batch).withColumn(
                "ym", year_month("window_start")
            )
            upsert_summary_partitions(
                metrics_table, batch_metrics, aggregate_metrics, position=batch_id
            )
        after_batch(metrics_table.read().drop("ym"))

    handler = with_deduplication(seen_ids_table, id_column, process_batch)
    run_foreach_batch(stream, handler, f"{path}/_checkpoint", every_seconds)
    return metrics_table.read().drop("ym")


def stream_load_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``hourly_loads`` with card counts and ingestion lag per site and hour."""
    output_dir = output_dir or new_scratch_dir(spark, "load-stream")
    cards = stream_input(spark, data_dir, "listing_cards").selectExpr(
        "card_id",
        "source",
        "seen_at",
        "received_at",
        "link IS NULL AS no_link",
        "date(seen_at) AS day",
    )

    def to_metrics(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "source",
            "window(seen_at, '1 hour').start AS window_start",
            "1L AS cards",
            "bigint(no_link) AS rejected",
            f"bigint({CARD_IS_LATE}) AS late",
            "bigint(floor(CAST(received_at - seen_at AS decimal(24, 6)))) AS max_lag_seconds",
        )

    aggregations = {
        "cards": "sum",
        "rejected": "sum",
        "late": "sum",
        "max_lag_seconds": "max",
    }
    path = f"{output_dir}/hourly_loads"
    return _count_in_windows(
        cards, "card_id", to_metrics, aggregations, path, every_seconds
    )


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Alert on windows in which a site logs at least three errors and its error rate exceeds 20%.

    Windows last one hour and slide by 15 minutes. ``error_alerts`` is refreshed after every batch.
    ``error_windows`` retains counts for all windows, since late lines can raise or clear an alert.
    """
    output_dir = output_dir or new_scratch_dir(spark, "error-stream")
    alerts_table = Table(spark, f"{output_dir}/error_alerts", order_by=["window_start"])
    entries = parse_header_lines(stream_input(spark, data_dir, "task_logs")).selectExpr(
        "line_id", "source", "logged_at", "level", "date(logged_at) AS day"
    )

    def to_metrics(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "source",
            "window(logged_at, '1 hour', '15 minutes').start AS window_start",
            "1L AS entries",
            "bigint(level = 'ERROR') AS errors",
        )

    def refresh_alerts(metrics: DataFrame) -> None:
        alerts_table.replace(metrics.filter(TOO_MANY_ERRORS))

    aggregations = {"entries": "sum", "errors": "sum"}
    path = f"{output_dir}/error_windows"
    _count_in_windows(
        entries,
        "line_id",
        to_metrics,
        aggregations,
        path,
        every_seconds,
        refresh_alerts,
    )
    return alerts_table.read()


def _aggregate_by_run(progress: DataFrame) -> DataFrame:
    return progress.groupBy("run_id", "source", "bucket").agg(
        F.min("started_at").alias("started_at"),
        *(F.max(name).alias(name) for name in ("last_heard_at", "last_line", "ended")),
    )


def _find_stalled_runs(runs: DataFrame) -> DataFrame:
    cutoff = runs.selectExpr(f"max(last_heard_at) - {STALLED_AFTER}").scalar()
    return runs.filter(~col("ended") & (col("last_heard_at") < cutoff)).selectExpr(
        "run_id",
        "source",
        "started_at",
        "last_heard_at",
        "last_line.message AS last_message",
    )


def stream_stalled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Detect unfinished collector runs inactive for over an hour as of the latest log entry.

    ``stalled_runs`` is refreshed after every batch. ``collector_runs`` has one row per run and
    tolerates duplicate and late lines. Unfinished runs are copied to ``open_runs``, along with each
    bucket's most recently active run to track event time, so detection doesn't scan the history.
    """
    output_dir = output_dir or new_scratch_dir(spark, "run-stream")
    runs_table = Table(
        spark, f"{output_dir}/collector_runs", ["bucket"], order_by=["run_id"]
    )
    open_runs_table = Table(spark, f"{output_dir}/open_runs", ["bucket"])
    stalled_runs_table = Table(spark, f"{output_dir}/stalled_runs")
    progress = parse_header_lines(stream_input(spark, data_dir, "task_logs")).select(
        "run_id",
        "source",
        pmod(block_id("run_id"), lit(RUN_BUCKETS)).alias("bucket"),
        col("logged_at").alias("started_at"),
        col("logged_at").alias("last_heard_at"),
        struct("line_id", "message").alias("last_line"),
        expr(f"{RUN_FINISHED} OR {RUN_FAILED}").alias("ended"),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_runs = checkpoint_rows(_aggregate_by_run(lines))
        if is_batch_pending(runs_table, batch_id):
            upsert_summary_partitions(
                runs_table, batch_runs, _aggregate_by_run, position=batch_id
            )
        buckets = distinct_values(batch_runs, "bucket")
        bucket_runs = runs_table.read().filter(col("bucket").isin(buckets))
        latest_event_time = F.max("last_heard_at").over(Window.partitionBy("bucket"))
        monitored_runs = bucket_runs.withColumn("clock", latest_event_time).filter(
            "NOT ended OR last_heard_at = clock"
        )
        open_runs_table.replace_partitions(monitored_runs.drop("clock"), buckets)
        stalled_runs_table.replace(_find_stalled_runs(open_runs_table.read()))

    run_foreach_batch(
        progress, process_batch, f"{runs_table.path}/_checkpoint", every_seconds
    )
    return stalled_runs_table.read()


def stream_request_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append each vacancy that matches a saved search to ``request_alerts``, once per search."""
    output_dir = output_dir or new_scratch_dir(spark, "alert-stream")
    alerts_table = Table(
        spark, f"{output_dir}/request_alerts", ["bucket"], order_by=["link"]
    )

    def process_batch(cards: DataFrame, batch_id: int) -> None:
        matches = find_matching_cards(
            cards, read_input(spark, data_dir, "user_requests")
        )
        bucket = pmod(F.hash(*VACANCY_KEY), lit(ALERT_BUCKETS))
        alerts = matches.withColumns({"raised_on": current_date(), "bucket": bucket})
        append_new(
            alerts_table,
            checkpoint_rows(alerts),
            ["request_id", *VACANCY_KEY],
            batch_id,
        )

    cards = stream_input(spark, data_dir, "listing_cards")
    cards = cards.select("card_id", *VACANCY_KEY, "name", "location")
    run_foreach_batch(
        cards, process_batch, f"{alerts_table.path}/_checkpoint", every_seconds
    )
    return alerts_table.read().drop("raised_on", "bucket")
