"""Query the version log.

The log is append-only. A state row (``sign`` +1) records a vacancy version and a cancel row (-1)
retracts one, regardless of arrival order. A version is live while its signs sum above 0, and its
values come from its latest state row. A vacancy's current row is its highest live version.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitwise_not,
    coalesce,
    col,
    expr,
    lead,
    max_by,
    trunc,
    when,
)

from hirelake.operators.running import with_earlier_max
from hirelake.operators.sizing import get_shuffle_partitions
from hirelake.operators.skew import split_hot_keys
from hirelake.session import checkpoint_rows
from hirelake.vacancy import VACANCY_KEY, VERSION_KEY

TRACKED_FIELDS = [
    "name",
    "location",
    "level",
    "company",
    "salary",
    "description",
    "status",
]

# Data quality rules, evaluated per version. Each predicate is true on a violation.
AUDIT_RULES = {
    "duplicate_state": "net > 1",
    "orphan_cancel": "net < 0",
    "not_cancelled": "net > 0 AND best_later_net > 0",
    "split_months": "first_month != last_month",
    "version_gap": "version > 1 AND has_predecessor IS NULL",
    "closed_without_date": "has_undated_closing",
    "closed_before_created": "has_early_closing",
}


def _value_columns(df: DataFrame, *keys: str) -> list[str]:
    return [name for name in df.columns if name not in (*VERSION_KEY, "sign", *keys)]


def _max_by_columns(order_by: str, columns: list[str]) -> list[Column]:
    """Build one ``max_by`` per column so Catalyst can prune unused ones from scan and shuffle."""
    return [expr(f"max_by({name}, {order_by}) AS {name}") for name in columns]


def nullify_cancel_values(log: DataFrame) -> DataFrame:
    """Null out the value columns of cancel rows, since only their sign matters."""
    is_state_row = col("sign") == 1
    return log.withColumns(
        {name: when(is_state_row, log[name]) for name in _value_columns(log)}
    )


def repartition_by_vacancy(
    log: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by vacancy so that later per-version and per-vacancy steps need no shuffle.

    Versions share most values, so sorting them first improves compression. Unsuitable for hot keys.
    """
    sorted_log = log.sortWithinPartitions(*VERSION_KEY)
    return (
        sorted_log.repartition(num_partitions, *VACANCY_KEY)
        if num_partitions
        else sorted_log.repartition(*VACANCY_KEY)
    )


def aggregate_versions(log: DataFrame, *keys: str) -> DataFrame:
    """Return ``net_sign`` and the latest state row's values, if any, per version and ``keys``."""
    latest_values = _max_by_columns(
        "IF(sign = 1, row_id, NULL)", _value_columns(log, *keys)
    )
    return log.groupBy(*VERSION_KEY, *keys).agg(
        expr("sum(sign) AS net_sign"), *latest_values
    )


def get_live_versions(log: DataFrame) -> DataFrame:
    """Return the versions with more state rows than cancel rows."""
    return aggregate_versions(log).filter("net_sign > 0")


def _select_highest_version(versions: DataFrame, *keys: str) -> DataFrame:
    latest_values = _max_by_columns(
        "version", _value_columns(versions, "net_sign", *keys)
    )
    return versions.groupBy(*keys, *VACANCY_KEY).agg(
        expr("max(version) AS version"), *latest_values
    )


def current_rows(log: DataFrame, gather: bool = False) -> DataFrame:
    """Return the highest live version of each vacancy, whether open or closed.

    By default, rows are shuffled twice: by version, then by vacancy. With ``gather``, only hot keys
    are shuffled twice and the rest once. This costs a key count but pays off when descriptions
    are read.
    """
    if not gather:
        return _select_highest_version(get_live_versions(log))
    regular_rows, hot_rows = split_hot_keys(log, VACANCY_KEY)
    # Spark would otherwise coalesce partitions by compressed size, which underestimates text data.
    num_partitions = max(get_shuffle_partitions(log), log.rdd.getNumPartitions())
    return current_rows(
        repartition_by_vacancy(nullify_cancel_values(regular_rows), num_partitions)
    ).union(current_rows(hot_rows))


def get_open_rows(log: DataFrame) -> DataFrame:
    """Return the current row of each open vacancy."""
    return current_rows(log).filter("status = 'existing'")


def get_month_end_rows(log: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns`` from each vacancy's current row as of every month end in the log.

    Each version is aggregated cumulatively by month and exploded over the months it stays live,
    which avoids rescanning the log for every month.
    """
    month = trunc("inserted_at", "MM").alias("month")
    log_with_month = log.select(*VERSION_KEY, "sign", "row_id", *columns, month)
    last_month = log_with_month.agg(F.max("month")).scalar()
    month_window = Window.partitionBy(*VERSION_KEY).orderBy("month")
    running_totals = aggregate_versions(log_with_month, "month").select(
        *VERSION_KEY,
        "month",
        add_months(lead("month").over(month_window), -1).alias("until"),
        F.sum("net_sign").over(month_window).alias("net_sign"),
        *(max_by(name, "row_id").over(month_window).alias(name) for name in columns),
    )
    live_versions = (
        running_totals.filter("net_sign > 0")
        .withColumn("until", coalesce("until", last_month))
        .selectExpr("*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS live_in")
        .selectExpr("last_day(live_in) AS month_end", *VERSION_KEY, *columns)
    )
    return _select_highest_version(live_versions, "month_end")


def compute_field_changes(log: DataFrame) -> DataFrame:
    """Return one row per field changed since a vacancy's previous version, ignoring cancel rows."""
    string_casts = ", ".join(
        f"CAST({name} AS string) AS {name}" for name in TRACKED_FIELDS
    )
    versions = aggregate_versions(log.filter("sign = 1")).selectExpr(
        *VERSION_KEY, f"struct(version, date_of_download, {string_casts}) AS new"
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in TRACKED_FIELDS
    )
    return (
        with_earlier_max(versions, "old", "new", VACANCY_KEY, "version")
        .filter("old IS NOT NULL")
        .selectExpr(
            *VERSION_KEY,
            "old.version AS previous_version",
            "new.date_of_download AS changed_on",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *VERSION_KEY,
            "field",
            "previous_version",
            "old_value",
            "new_value",
            "changed_on",
        )
    )


def audit_version_log(log: DataFrame) -> DataFrame:
    """Return one row per version and violated rule in ``AUDIT_RULES``."""
    closed_without_date = "status = 'closed' AND date_closed IS NULL"
    version_stats = log.groupBy(*VERSION_KEY).agg(
        expr("sum(sign) AS net"),
        expr("count(*) AS row_count"),
        expr("trunc(min(date_of_download), 'MM') AS first_month"),
        expr("trunc(max(date_of_download), 'MM') AS last_month"),
        expr(f"any(sign = 1 AND {closed_without_date}) AS has_undated_closing"),
        expr("any(sign = 1 AND date_closed < date_created) AS has_early_closing"),
    )
    versions = checkpoint_rows(version_stats)
    successors = versions.selectExpr(
        *VACANCY_KEY, "try_add(version, 1) AS version", "true AS has_predecessor"
    )
    rule_checks = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in AUDIT_RULES.items()
    )
    return (
        with_earlier_max(
            versions, "best_later_net", "net", VACANCY_KEY, bitwise_not("version")
        )
        .join(successors, VERSION_KEY, "left")
        .selectExpr(
            *VERSION_KEY,
            f"explode(array_compact(array({rule_checks}))) AS problem",
            "net",
            "row_count",
        )
    )
