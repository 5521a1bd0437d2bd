"""Daily load of listing cards into the raw table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit, to_date

from hirelake.cards.duplicates import deduplicate_daily_cards
from hirelake.functions.dates import is_on_days
from hirelake.functions.text import drop_semicolons
from hirelake.operators.latest import fill_as_of, latest
from hirelake.operators.sizing import broadcast_if_small, distinct_values
from hirelake.pages.layouts import CARD_FIELDS
from hirelake.plans.site_runs import as_raw_rows
from hirelake.session import run_concurrently, new_scratch_dir
from hirelake.sources.inputs import read_input
from hirelake.sources.table import Table
from hirelake.vacancy import FETCH_ORDER, VACANCY_KEY


def _detail_history(details: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the latest successful fetch per vacancy and day.

    Fetches that predate ``days`` are assigned to the earliest of those days.
    """
    first_day = lit(min(days, default=None))
    last_day = lit(max(days, default=None))
    fetches = details.filter(
        isnotnull("description") & (to_date("fetched_at") <= last_day)
    ).select(
        *VACANCY_KEY,
        *FETCH_ORDER,
        greatest(to_date("fetched_at"), first_day).alias("day"),
        col("name").alias("detail_name"),
        drop_semicolons("description").alias("description"),
    )
    return latest(fetches, [*VACANCY_KEY, "day"], FETCH_ORDER).drop(*FETCH_ORDER)


def build_daily_cards(
    cards: DataFrame, details: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the latest card per vacancy and day, with the description as of that day."""
    history = _detail_history(details, days)
    return fill_as_of(
        deduplicate_daily_cards(cards, *CARD_FIELDS), history, VACANCY_KEY, "day"
    ).selectExpr(
        "* EXCEPT (day, name, detail_name)",
        "day AS date_of_download",
        "coalesce(detail_name, name) AS name",
    )


def daily_raw_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load ``days`` (by default, all days with cards) into ``raw_daily`` and return the table.

    Each run atomically overwrites only its days' partitions, so it is safe to rerun after a failure
    or for late-arriving cards. Cards without a link are written to ``quarantine_cards``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "daily-load")
    cards = read_input(spark, data_dir, "listing_cards").filter(
        is_on_days("seen_at", days)
    )
    cards_with_day = cards.withColumn("day", to_date("seen_at"))
    details = read_input(spark, data_dir, "detail_texts")
    if days is None:
        days = distinct_values(cards_with_day, "day")
    else:
        vacancy_keys = broadcast_if_small(cards.select(*VACANCY_KEY).distinct())
        details = details.join(vacancy_keys, VACANCY_KEY, "left_semi")

    raw = Table(
        spark, f"{output_dir}/raw_daily", ["ym", "date_of_download"], order_by=["link"]
    )
    quarantine = Table(spark, f"{output_dir}/quarantine_cards", ["day"])

    def write_raw() -> None:
        daily_cards = build_daily_cards(cards, details, days)
        raw.replace_partitions(
            as_raw_rows(daily_cards, read_input(spark, data_dir, "sites")), days
        )

    def write_quarantine() -> None:
        quarantine.replace_partitions(cards_with_day.filter("link IS NULL"), days)

    run_concurrently(spark, write_raw, write_quarantine)
    return raw.read().drop("ym")
