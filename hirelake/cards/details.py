"""Join listing cards to their fetched detail pages.

Both sides are reduced to one row per vacancy before the join, so a pinned vacancy with millions
of cards and fetches causes no skew or fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.text import drop_semicolons, has_content, split_distinct
from hirelake.history.snapshots import get_latest_snapshot
from hirelake.operators.latest import latest
from hirelake.vacancy import FETCH_ORDER, SEEN_ORDER, VACANCY_KEY


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest fetch with a non-null description for each vacancy."""
    return latest(details.filter("description IS NOT NULL"), VACANCY_KEY, FETCH_ORDER)


def with_descriptions(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Add the latest successful fetch's description, tags and name to each vacancy's latest card."""
    linked_cards = select_cards_with_links(
        cards, "name AS card_name", "location", "company", *SEEN_ORDER
    )
    return (
        latest(linked_cards, VACANCY_KEY, SEEN_ORDER)
        .join(get_latest_details(details), VACANCY_KEY, "left")
        .select(
            *VACANCY_KEY,
            expr("coalesce(name, card_name) AS name"),
            "location",
            "company",
            "fetch_id",
            coalesce(drop_semicolons("description"), lit("")).alias("description"),
            coalesce(split_distinct("tags", "\n"), array()).alias("tags"),
        )
    )


def build_fetch_queue(
    cards: DataFrame, details: DataFrame, stale_after_days: int = 7
) -> DataFrame:
    """Return the vacancies in each site's latest snapshot that need fetching, with the reason."""
    fetch_stats = details.groupBy(*VACANCY_KEY).agg(
        count("*").alias("attempts"),
        F.max(when(has_content("description"), col("fetched_at"))).alias(
            "last_success"
        ),
    )
    reason = (
        when(isnull("attempts"), "never_fetched")
        .when(isnull("last_success"), "failed")
        .when(datediff("day", "last_success") > stale_after_days, "stale")
    )
    return (
        get_latest_snapshot(cards)
        .join(fetch_stats, VACANCY_KEY, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *VACANCY_KEY, "reason", "coalesce(attempts, 0) AS attempts", "last_success"
        )
    )
