"""Parse card posting dates and reconcile them per vacancy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, to_date

from hirelake.cards.free_form_dates import with_free_form_dates
from hirelake.functions.dates import (
    RUSSIAN_FORMATS,
    RUSSIAN_OR_ENGLISH_FORMATS,
    fill_unknown_date,
    parse_date,
)
from hirelake.vacancy import VACANCY_KEY


def get_date_texts(cards: DataFrame) -> DataFrame:
    """Return distinct cards with their ``date_text`` and observation date, ``run_date``."""
    return cards.selectExpr(
        "card_id", "date_text", "to_date(seen_at) AS run_date"
    ).distinct()


def parse_russian_card_dates(cards: DataFrame) -> DataFrame:
    """Parse each non-null ``date_text`` into ``date_created``; null if no Russian format matches."""
    date_created = parse_date("date_text", "run_date", RUSSIAN_FORMATS).alias(
        "date_created"
    )
    return (
        get_date_texts(cards)
        .filter("date_text IS NOT NULL")
        .select("card_id", "date_text", date_created)
    )


def build_export_dates(cards: DataFrame) -> DataFrame:
    """Return each card's Russian or English date as a ``parsed`` date and as an export string."""
    parsed_date = parse_date("date_text", "run_date", RUSSIAN_OR_ENGLISH_FORMATS).alias(
        "parsed"
    )
    return (
        get_date_texts(cards)
        .select("card_id", parsed_date)
        .withColumn("vacancy_date", fill_unknown_date("parsed").cast("string"))
    )


def reconcile_posting_dates(cards: DataFrame) -> DataFrame:
    """Return each vacancy's earliest and latest posting date, and how many cards match the earliest.

    Strict parsing is tried first, then free-form parsing. Dates after the observation date are
    ignored. Cards are pre-aggregated per day so that pinned vacancies don't cause skew.
    """
    dated_cards = (
        cards.select("card_id", *VACANCY_KEY, "date_text", "seen_at")
        .dropna()
        .distinct()
    )
    strict_date = parse_date(
        "date_text", to_date("seen_at"), RUSSIAN_OR_ENGLISH_FORMATS
    )
    return (
        with_free_form_dates(dated_cards)
        .withColumn("named", coalesce(strict_date, "parsed"))
        .groupBy(
            *VACANCY_KEY, expr("IF(named <= to_date(seen_at), named, NULL) AS day")
        )
        .count()
        .groupBy(*VACANCY_KEY)
        .agg(
            expr("min(day) AS posted_on"),
            expr("max(day) AS latest_named"),
            expr("sum(count) AS cards"),
            expr("sum(IF(day IS NULL, 0, count)) AS read_cards"),
            expr("zeroifnull(min_by(count, day)) AS agreeing"),
        )
    )
