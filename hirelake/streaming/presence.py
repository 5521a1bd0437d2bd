"""Close vacancies that no longer appear in the card stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.dates import year_month
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows, new_scratch_dir
from hirelake.sources.inputs import stream_input
from hirelake.sources.table import Table
from hirelake.streaming.batches import (
    is_batch_pending,
    run_foreach_batch,
    with_deduplication,
)
from hirelake.vacancy import VACANCY_KEY

SESSION_GAP = "INTERVAL 72 HOURS"


def sessionize_periods(periods: DataFrame) -> DataFrame:
    """Merge a vacancy's periods at most ``SESSION_GAP`` apart; ``ym`` is the last card's month."""
    vacancy_window = Window.partitionBy(*VACANCY_KEY).orderBy("first_seen_at")
    previous_end = F.max("last_seen_at").over(
        vacancy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("silence", col("first_seen_at") - previous_end)
        .withColumn(
            "spell", expr(f"count_if(silence > {SESSION_GAP})").over(vacancy_window)
        )
        .groupBy(*VACANCY_KEY, "spell")
        .agg(
            expr("min(first_seen_at) AS first_seen_at"),
            expr("max(last_seen_at) AS last_seen_at"),
            expr("sum(cards) AS cards"),
        )
        .withColumn("ym", year_month("last_seen_at"))
        .drop("spell")
    )


def with_status(sessions: DataFrame, latest_event_times: DataFrame) -> DataFrame:
    """Add ``status``, closing sessions that have timed out as of their site's latest event time."""
    status = f"IF(now - last_seen_at > {SESSION_GAP}, 'closed', 'existing') AS status"
    joined = sessions.join(broadcast_if_small(latest_event_times), "source")
    return joined.selectExpr("* EXCEPT (ym, now)", status)


def upsert_sessions(table: Table, cards: DataFrame, batch_id: int) -> None:
    """Merge new cards into the sessions they could extend, without rewriting other sessions.

    A day is shorter than the session gap, so cards are pre-aggregated per vacancy and day.
    """
    periods = (
        cards.groupBy(*VACANCY_KEY, "day")
        .agg(
            expr("min(seen_at) AS first_seen_at"),
            expr("max(seen_at) AS last_seen_at"),
            expr("count(*) AS cards"),
        )
        .drop("day")
    )
    if not table.exists():
        table.replace(sessionize_periods(periods), position=batch_id)
        return
    cutoff = cards.selectExpr(f"string(min(seen_at) - {SESSION_GAP})").first()[0]
    cutoff = lit(cutoff).cast("timestamp_ntz")
    session_key = [*VACANCY_KEY, "first_seen_at"]
    existing = table.read(
        matching=broadcast_if_small(cards.select(*VACANCY_KEY).distinct())
    )
    candidates = existing.filter(
        (col("ym") >= year_month(cutoff)) & (col("last_seen_at") >= cutoff)
    )
    periods = checkpoint_rows(periods.union(candidates.select(*periods.columns)))
    table.upsert(
        sessionize_periods(periods),
        periods.select(*session_key).distinct(),
        position=batch_id,
    )


def stream_close_on_silence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Track vacancy listing sessions in ``spells``, closing them after three days without a card.

    Inactivity is measured against each site's latest event time, stored in ``site_clocks``, so a
    site-wide outage closes nothing. ``with_status`` derives the status from the two tables. A late
    card may merge two sessions and thereby reverse a closure.
    """
    output_dir = output_dir or new_scratch_dir(spark, "presence-stream")
    sessions_table = Table(spark, f"{output_dir}/spells", ["ym"], order_by=["link"])
    seen_ids_table = Table(
        spark, f"{output_dir}/spells_seen", ["day"], order_by=["card_id"]
    )
    event_times_table = Table(spark, f"{output_dir}/site_clocks")

    def process_batch(cards: DataFrame, batch_id: int) -> None:
        if is_batch_pending(sessions_table, batch_id):
            upsert_sessions(sessions_table, cards, batch_id)
        event_times = cards.selectExpr("source", "seen_at AS now")
        event_times = (
            event_times.union(event_times_table.read())
            if event_times_table.exists()
            else event_times
        )
        event_times_table.replace(
            event_times.groupBy("source").agg(F.max("now").alias("now"))
        )

    cards = select_cards_with_links(
        stream_input(spark, data_dir, "listing_cards"), "card_id", "seen_at"
    )
    handler = with_deduplication(seen_ids_table, "card_id", process_batch)
    run_foreach_batch(
        cards, handler, f"{sessions_table.path}/_checkpoint", every_seconds
    )
    return with_status(sessions_table.read(), event_times_table.read())
