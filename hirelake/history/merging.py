"""Compute incremental updates to the version log from daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    first,
    get,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from hirelake.history.snapshots import SiteDays, lookup_site_days
from hirelake.history.versions import aggregate_versions
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows
from hirelake.vacancy import VACANCY_KEY, VERSION_KEY

_METADATA_COLUMNS = [*VACANCY_KEY, "row_id", "sign", "inserted_at", "ym"]


def compute_log_changes(
    log: DataFrame,
    sightings: DataFrame,
    site_days: SiteDays,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the rows to append for the ``site_days`` snapshots, as if merged sequentially.

    ``sightings`` has one row per vacancy and snapshot ``day``, with ``date_created`` and other log
    columns; a null keeps the previous value. A vacancy gets a new version when it first appears,
    reappears, disappears, or changes in any of ``tracked_columns``. The superseded row is copied as
    a cancel row with its original download date, so both land in the same monthly partition.

    Changes are detected by comparing hashes. Full rows are fetched only for changed vacancies.
    """
    versions = checkpoint_rows(
        _compute_next_versions(
            _build_baseline_sightings(log, site_days, tracked_columns),
            sightings,
            site_days,
            tracked_columns,
        )
    )
    value_columns = [name for name in log.columns if name not in _METADATA_COLUMNS]
    superseded_keys = broadcast_if_small(
        versions.filter("is_first").select(*VACANCY_KEY, "row_id").dropna()
    )
    superseded_rows = log.join(superseded_keys, superseded_keys.columns, "left_semi")
    value_exprs = {
        name: (
            f"coalesce({name}, old.{name})"
            if name in versions.columns
            else f"old.{name}"
        )
        for name in value_columns
    }
    value_exprs |= {"date_created": "coalesce(old.date_created, date_created)"}
    value_exprs |= {"date_closed": "IF(status = 'closed', date_of_download, NULL)"}
    new_row = struct(*(F.expr(expr).alias(name) for name, expr in value_exprs.items()))
    signed_rows_expr = """
        inline(array(
            struct(IF(is_first, old, NULL) AS row, -1 AS sign),
            struct(new AS row, 1 AS sign),
            struct(IF(is_last, NULL, new) AS row, -1 AS sign)
        ))"""
    return (
        versions.join(
            superseded_rows.select(*VACANCY_KEY, struct(*value_columns).alias("old")),
            VACANCY_KEY,
            "left",
        )
        .withColumn("new", new_row)
        .selectExpr(*VACANCY_KEY, signed_rows_expr)
        .filter("row IS NOT NULL")
        .select(*VACANCY_KEY, "row.*", "sign")
        .sortWithinPartitions(*VERSION_KEY, desc("sign"))
    )


def compute_log_corrections(log: DataFrame, expected_log: DataFrame) -> DataFrame:
    """Return the rows to append to reconcile ``log`` with the vacancies in ``expected_log``.

    Missing or mismatched versions get a new state row, and versions that should not be live are
    cancelled. Matching versions produce no rows.
    """
    value_columns = [
        name for name in log.columns if name not in (*_METADATA_COLUMNS, "version")
    ]

    def summarize_versions(df: DataFrame, alias: str) -> DataFrame:
        packed = df.select(
            *VERSION_KEY, "sign", "row_id", struct(*value_columns).alias(alias)
        )
        return aggregate_versions(packed).selectExpr(
            *VERSION_KEY, alias, f"net_sign AS {alias}_net"
        )

    signed_rows_expr = """
        inline(array(
            struct(coalesce(old, new) AS row, -1 AS sign, cancels AS times),
            struct(new AS row, 1 AS sign, statements AS times),
            struct(new AS row, -1 AS sign, had - cancels + statements - wanted AS times)
        ))"""
    return (
        summarize_versions(log.join(expected_log, VACANCY_KEY, "left_semi"), "old")
        .join(summarize_versions(expected_log, "new"), VERSION_KEY, "full")
        .selectExpr("*", "zeroifnull(old_net) AS had", "zeroifnull(new_net) AS wanted")
        .selectExpr("*", "int(new IS NOT NULL AND NOT old <=> new) AS restated")
        .selectExpr("*", "IF(old <=> new, 0, greatest(had, 0)) AS cancels")
        .selectExpr("*", "greatest(wanted - had + cancels, restated) AS statements")
        .selectExpr(*VERSION_KEY, signed_rows_expr)
        .filter("row IS NOT NULL AND times > 0")
        .selectExpr(
            *VERSION_KEY, "row.*", "explode(array_repeat(sign, int(times))) AS sign"
        )
    )


def _hash_expressions(tracked_columns: Sequence[str]) -> list[str]:
    return [
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}_hash"
        for name in tracked_columns
    ]


def _build_baseline_sightings(
    log: DataFrame, site_days: SiteDays, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build one baseline sighting per logged vacancy that sorts before all snapshot days.

    For open vacancies, ``next_day`` is the site's first snapshot day.
    """
    hashed_log = log.filter(col("source").isin(list(site_days))).selectExpr(
        *VERSION_KEY,
        "sign",
        "row_id",
        "status = 'existing' AS is_open",
        *_hash_expressions(tracked_columns),
    )
    current_values = (
        F.expr(f"max_by({name}, IF(net_sign > 0, version, NULL)) AS {name}")
        for name in hashed_log.drop(*VERSION_KEY, "sign").columns
    )
    return (
        aggregate_versions(hashed_log)
        .groupBy(*VACANCY_KEY)
        .agg(F.max("version").alias("last_version"), *current_values)
        .withColumn(
            "next_day", when(col("is_open"), get(lookup_site_days(site_days), 0))
        )
    )


def _compute_next_versions(
    baseline: DataFrame,
    sightings: DataFrame,
    site_days: SiteDays,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Emit a version for each new, changed or reopened vacancy, and a closed one for each gap."""
    value_columns = [
        name
        for name in sightings.columns
        if name not in (*VACANCY_KEY, "day", "date_created")
    ]
    hash_columns = [f"{name}_hash" for name in tracked_columns]
    snapshot_days = lookup_site_days(site_days)
    next_day = get(snapshot_days, array_position(snapshot_days, col("day")).cast("int"))
    day_window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    filled_hashes = {
        name: coalesce(last(name, ignorenulls=True).over(day_window), xxhash64(lit("")))
        for name in hash_columns
    }
    expected_sighting = lag(struct(*hash_columns, col("next_day").alias("day"))).over(
        day_window
    )
    states = (
        sightings.selectExpr("*", *_hash_expressions(tracked_columns))
        .withColumn("next_day", next_day)
        .unionByName(baseline, allowMissingColumns=True)
        .withColumns(
            filled_hashes
            | {
                name: first(name).over(day_window)
                for name in ("row_id", "last_version")
            }
        )
        .withColumns(
            {
                "starts": ~expected_sighting.eqNullSafe(struct(*hash_columns, "day")),
                "ends": ~lead("day").over(day_window).eqNullSafe(col("next_day")),
            }
        )
        .selectExpr(
            "*",
            """stack(2, 'existing', IF(starts, day, NULL), 'closed', IF(ends, next_day, NULL))
               AS (status, date_of_download)""",
        )
        .filter("date_of_download IS NOT NULL")
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(VACANCY_KEY)} ORDER BY date_of_download)"
    )
    return states.selectExpr(
        *VACANCY_KEY,
        "row_id",
        "status",
        "date_of_download",
        f"zeroifnull(last_version) + row_number() {over_clause} AS version",
        f"lag(status) {over_clause} IS NULL AS is_first",
        f"lead(status) {over_clause} IS NULL AS is_last",
        f"first(coalesce(date_created, day)) {over_clause} AS date_created",
        *(
            f"last(IF(status = 'existing', {name}, NULL), true) {over_clause} AS {name}"
            for name in value_columns
        ),
    )
