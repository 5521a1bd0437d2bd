"""Volume and data quality metrics for collector loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    expr,
    lead,
    sha2,
    to_date,
)

from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.dates import null_if_unknown_date, year_month
from hirelake.functions.text import has_content, null_if_empty
from hirelake.pages.layouts import CARD_FIELDS
from hirelake.session import checkpoint_rows
from hirelake.vacancy import VACANCY_KEY

CARD_IS_LATE = "received_at - seen_at > INTERVAL 1 HOUR"
BASELINE_SNAPSHOTS = 7


def compute_daily_metrics(cards: DataFrame) -> DataFrame:
    """Compute load counts, completeness and timeliness per source and day.

    Every row is counted as exactly one of redelivered, rejected, duplicate or loaded.
    """
    dedup_keys = ["source", "day", "link", *CARD_FIELDS]
    duplicate_groups = (
        cards.selectExpr("*", "to_date(seen_at) AS day", f"{CARD_IS_LATE} AS is_late")
        .groupBy(*dedup_keys, "card_id", "is_late", "received_at")
        .count()
        .groupBy(*dedup_keys)
        .agg(
            expr("sum(count) AS rows_in"),
            expr("count(*) AS cards"),
            expr("count_if(is_late) AS late"),
            expr("max(received_at) AS received_at"),
        )
    )
    return duplicate_groups.groupBy("source", "day").agg(
        expr("sum(rows_in) AS rows_in"),
        expr("sum(rows_in - cards) AS redelivered"),
        expr("sum(IF(link IS NULL, cards, 0)) AS rejected"),
        expr("sum(IF(link IS NULL, 0, cards - 1)) AS duplicates"),
        expr("count(link) AS loaded"),
        expr("sum(late) AS late"),
        *(
            expr(f"sum(IF({field} != '', 0, cards)) / sum(cards) AS no_{field}_rate")
            for field in ("name", "location", "company")
        ),
        expr("max(received_at) AS last_received_at"),
    )


def compute_snapshot_health(cards: DataFrame) -> DataFrame:
    """Compare each source's link count per calendar day with the median of its recent snapshots.

    A day is 'missing' if it has no links and 'partial' if its count is below half that median.
    """
    link_counts = checkpoint_rows(
        select_cards_with_links(cards)
        .groupBy("source", "day")
        .agg(expr("count(DISTINCT link) AS links"))
    )
    last_day = link_counts.agg(F.max("day")).scalar()
    source_window = Window.partitionBy("source").orderBy("day")
    recent_counts = collect_list("links")
    snapshots = link_counts.withColumns(
        {
            "before": recent_counts.over(
                source_window.rowsBetween(-BASELINE_SNAPSHOTS, -1)
            ),
            "up_to": recent_counts.over(
                source_window.rowsBetween(1 - BASELINE_SNAPSHOTS, 0)
            ),
            "until": date_sub(lead("day").over(source_window), 1),
        }
    ).withColumn("until", coalesce("until", last_day))
    # Fill date gaps by expanding each snapshot to one row per day until the next snapshot.
    daily_counts = (
        snapshots.selectExpr(
            "* EXCEPT (day)", "posexplode(sequence(day, until)) AS (gap, day)"
        )
        .selectExpr("*", "sort_array(IF(gap = 0, before, up_to)) AS recent")
        .selectExpr(
            "source",
            "day",
            "IF(gap = 0, links, 0) AS links",
            """(get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))) / 2
               AS baseline""",
        )
    )
    state_expr = """
        CASE WHEN links = 0 THEN 'missing'
             WHEN links < baseline / 2 THEN 'partial'
             ELSE 'ok' END AS state"""
    last_ok_day = expr("max(IF(state = 'ok', day, NULL))").over(source_window)
    return daily_counts.selectExpr("*", state_expr).withColumn(
        "days_stale", datediff("day", last_ok_day)
    )


def compute_description_delays(
    cards: DataFrame, details: DataFrame, raw_log: DataFrame
) -> DataFrame:
    """Compute description coverage and fetch latency for new vacancies per source and day.

    A vacancy is new on the day of its first card, unless it appears earlier in the raw log.
    """
    first_logged = raw_log.groupBy(*VACANCY_KEY).agg(
        F.min("date_of_download").alias("logged")
    )
    first_seen = (
        select_cards_with_links(cards, "seen_at")
        .groupBy(*VACANCY_KEY)
        .agg(F.min("seen_at").alias("seen"))
    )
    first_fetched = (
        details.filter(has_content("description"))
        .groupBy(*VACANCY_KEY)
        .agg(F.min("fetched_at").alias("fetched"))
    )
    delay_hours = (
        "timestampdiff(SECOND, seen, IF(fetched < seen, seen, fetched)) / 3600"
    )
    return (
        first_seen.join(first_logged, VACANCY_KEY, "left")
        .filter("logged IS NULL OR logged >= to_date(seen)")
        .join(first_fetched, VACANCY_KEY, "left")
        .groupBy("source", to_date("seen").alias("day"))
        .agg(
            expr("count(*) AS new_vacancies"),
            expr("count(fetched) AS described"),
            expr("count_if(to_date(fetched) <= to_date(seen)) AS described_that_day"),
            expr(f"avg({delay_hours}) AS avg_hours_waited"),
        )
    )


def profile_columns(raw_log: DataFrame) -> DataFrame:
    """Count missing and distinct values per column, source and month in rows with ``sign = 1``."""
    short_text_cols = ["link", "name", "location", "level", "company"]
    column_exprs = {name: null_if_empty(name) for name in short_text_cols}
    column_exprs["salary"] = col("salary").cast("string")
    # Hash descriptions to avoid shuffling the full text.
    column_exprs["description"] = sha2(null_if_empty("description"), 256)
    column_exprs |= {
        name: null_if_unknown_date(name).cast("string")
        for name in ("date_created", "date_closed")
    }
    return (
        raw_log.filter("sign = 1")
        .withColumns({"ym": year_month("date_of_download"), **column_exprs})
        .unpivot(["source", "ym"], list(column_exprs), "column_name", "value")
        .groupBy("source", "ym", "column_name", "value")
        .count()
        .groupBy("source", "ym", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS missing"),
            expr("count(value) AS distinct_values"),
        )
        .withColumn("missing_rate", expr("missing / row_count"))
    )
