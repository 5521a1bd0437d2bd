"""Detect when vacancies open, change and close from daily snapshots.

A snapshot is the set of cards with links for one site and day. Each site is compared across its
own snapshot days, so a missed crawl does not close any vacancies. Cards are deduplicated per
vacancy and day before any window function, so window size is bounded by the number of days.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    reverse,
    row_number,
    to_date,
    try_element_at,
)

from hirelake.cards.duplicates import deduplicate_daily_cards, select_cards_with_links
from hirelake.functions.dates import is_on_days
from hirelake.functions.expressions import map_literal
from hirelake.monitoring.loads import compute_snapshot_health
from hirelake.operators.sizing import broadcast_if_small, distinct_values
from hirelake.vacancy import VACANCY_KEY, VERSION_KEY

SiteDays = Mapping[str, Sequence[date]]


def _with_snapshot_order(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the per-site snapshot sequence ``number`` and ``next_day`` for each row's ``day``."""
    day_window = Window.partitionBy("source").orderBy("day")
    snapshot_days = select_cards_with_links(cards).drop("link").distinct()
    numbered_days = snapshot_days.withColumns(
        {
            "number": row_number().over(day_window),
            "next_day": lead("day").over(day_window),
        }
    )
    return df.join(broadcast_if_small(numbered_days), ["source", "day"])


def collect_site_days(df: DataFrame) -> SiteDays:
    """Collect the sorted distinct ``day`` values for each ``source``."""
    site_days = defaultdict(list)
    for source, day in distinct_values(
        df.selectExpr("struct(source, day) AS pair"), "pair"
    ):
        site_days[source].append(day)
    return dict(site_days)


def lookup_site_days(site_days: SiteDays) -> Column:
    """Look up the array of days for each row's ``source``, or null if the site has no entry."""
    day_strings = {source: [*map(str, days)] for source, days in site_days.items()}
    return try_element_at(map_literal(day_strings, "array<date>"), col("source"))


def is_on_site_days(time_column: str, site_days: SiteDays) -> Column:
    """Check whether a timestamp is on one of its site's days. The range filter is pushed down."""
    all_days = sorted({day for days in site_days.values() for day in days})
    return is_on_days(time_column, all_days) & array_contains(
        lookup_site_days(site_days), to_date(time_column)
    )


def is_on_or_after_first_day(
    time_column: str, first_days: Mapping[str, date]
) -> Column:
    """Check whether a timestamp is on or after its site's first day; true if the site has none."""
    if not first_days:
        return lit(True)
    earliest = lit(min(first_days.values())).cast("timestamp_ntz")
    pushdown_filter = (col(time_column) >= earliest) | ~col("source").isin(
        list(first_days)
    )
    first_day = lookup_site_days({source: [day] for source, day in first_days.items()})[
        0
    ]
    return pushdown_filter & coalesce(to_date(time_column) >= first_day, lit(True))


def get_latest_snapshot_days(cards: DataFrame, count: int = 1) -> SiteDays:
    """Return the latest ``count`` snapshot days for each site."""
    return {
        source: days[-count:]
        for source, days in collect_site_days(select_cards_with_links(cards)).items()
    }


def get_latest_snapshot(cards: DataFrame) -> DataFrame:
    """Return the vacancies listed on each site's latest snapshot ``day``."""
    return select_cards_with_links(
        cards.filter(is_on_site_days("seen_at", get_latest_snapshot_days(cards)))
    ).distinct()


def diff_latest_snapshots(cards: DataFrame) -> DataFrame:
    """Label each vacancy in a site's two latest snapshots as 'new', 'existing' or 'closed'."""
    site_days = get_latest_snapshot_days(cards, 2)
    change_expr = """
        CASE WHEN first_seen = days[0] THEN 'new'
             WHEN last_seen = days[0] THEN 'existing'
             ELSE 'closed' END AS change"""
    return (
        select_cards_with_links(cards.filter(is_on_site_days("seen_at", site_days)))
        .groupBy(*VACANCY_KEY)
        .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"))
        .withColumn("days", reverse(lookup_site_days(site_days)))
        .selectExpr(
            *VACANCY_KEY, change_expr, "get(days, 1) AS previous_day", "days[0] AS day"
        )
    )


def compute_vacancy_statuses(cards: DataFrame) -> DataFrame:
    """Return each vacancy's status and seen dates; the first snapshot after them closes it."""
    vacancies = (
        select_cards_with_links(cards)
        .distinct()
        .groupBy(*VACANCY_KEY)
        .agg(
            expr("min(day) AS first_seen"),
            expr("max(day) AS day"),
            expr("count(*) AS days_seen"),
        )
    )
    return _with_snapshot_order(vacancies, cards).selectExpr(
        *VACANCY_KEY,
        "first_seen",
        "day AS last_seen",
        "days_seen",
        "IF(next_day IS NULL, 'existing', 'closed') AS status",
        "next_day AS date_closed",
    )


def compute_presence_periods(cards: DataFrame) -> DataFrame:
    """Find the runs of consecutive snapshots that list each vacancy (gaps and islands)."""
    vacancy_window = Window.partitionBy(*VACANCY_KEY)
    missed_snapshots = col("number") - row_number().over(vacancy_window.orderBy("day"))
    return (
        _with_snapshot_order(select_cards_with_links(cards).distinct(), cards)
        .withColumn("missed", missed_snapshots)
        .groupBy(*VACANCY_KEY, "missed")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("count(*) AS snapshots"),
            expr("max_by(next_day, day) AS date_closed"),
        )
        .withColumn("spell", row_number().over(vacancy_window.orderBy("missed")))
        .selectExpr(
            *VACANCY_KEY, "spell", "first_day", "last_day", "snapshots", "date_closed"
        )
    )


def rebuild_version_log(cards: DataFrame) -> DataFrame:
    """Rebuild the version log as if all snapshots had been merged sequentially.

    A sighting starts a new version if it differs from the previous one or follows a gap. A closed
    version is emitted after it if the vacancy is missing from the next snapshot.
    """
    sightings = _with_snapshot_order(
        deduplicate_daily_cards(cards, "name", "location").fillna(""), cards
    )
    day_window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    expected_sighting = lag(expr("struct(name, location, next_day AS day)")).over(
        day_window
    )
    states = sightings.withColumns(
        {
            "starts": ~expected_sighting.eqNullSafe(
                expr("struct(name, location, day)")
            ),
            "ends": ~lead("day").over(day_window).eqNullSafe(col("next_day")),
        }
    ).selectExpr(
        "*",
        """stack(2, starts, 'existing', day, ends, 'closed', next_day)
           AS (is_version, status, date_of_download)""",
    )
    download_window = Window.partitionBy(*VACANCY_KEY).orderBy("date_of_download")
    versions = states.filter("is_version").withColumns(
        {
            "version": row_number().over(download_window).cast("bigint"),
            "replaced": lead("status").over(download_window).isNotNull(),
        }
    )
    return versions.selectExpr(
        *VERSION_KEY,
        "explode(IF(replaced, array(1, -1), array(1))) AS sign",
        "name",
        "location",
        "status",
        "date_of_download",
        "IF(status = 'closed', date_of_download, NULL) AS date_closed",
    )


def find_confirmed_closures(cards: DataFrame) -> DataFrame:
    """Find closures confirmed by absence from a complete snapshot, with any reopening date."""
    day_desc_window = Window.partitionBy("source").orderBy(desc("day"))
    later_days_window = day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_complete_day = expr("min(IF(state = 'ok', day, NULL))").over(later_days_window)
    closure_dates = compute_snapshot_health(cards).select(
        "source", "day", next_complete_day.alias("date_closed")
    )
    return (
        select_cards_with_links(cards)
        .distinct()
        .withColumn(
            "reopened_on",
            lead("day").over(Window.partitionBy(*VACANCY_KEY).orderBy("day")),
        )
        .join(broadcast_if_small(closure_dates), ["source", "day"])
        .filter("date_closed IS NOT NULL AND coalesce(reopened_on > date_closed, true)")
        .selectExpr(*VACANCY_KEY, "date_closed", "day AS last_seen", "reopened_on")
    )
