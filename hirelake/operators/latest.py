"""Latest-row deduplication and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnull, last, max_by, struct

from hirelake.operators.skew import deterministic_salt


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return one row per key: the one with the greatest ``order_by`` values.

    Uses an aggregate rather than a window: partial aggregation shuffles one row per key from
    each task, so a hot key costs no more than any other.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("chosen")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(
            *(name if name in keys else f"chosen.{name}" for name in rows.columns)
        )
    )


def fill_as_of(
    daily: DataFrame, history: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Enrich each row with the values of its key's latest ``history`` row on or before its day.

    To keep windows bounded, ``daily`` must have few rows per key and day, and ``history`` at most one.
    """
    value_cols = [name for name in history.columns if name not in (*keys, day)]
    events = history.select(*keys, day, struct(*value_cols).alias("known"))
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(day, isnull("known"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily.unionByName(events, allowMissingColumns=True)
        .withColumn("as_of", last("known", ignorenulls=True).over(as_of_window))
        .filter("known IS NULL")
        .selectExpr(*daily.columns, "as_of.*")
    )


def join_as_of(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join as in ``fill_as_of``, using salting to support any number of ``rows`` per key and day."""
    salted = rows.withColumn("salt", deterministic_salt(*rows.columns))
    as_of_lookup = fill_as_of(
        salted.select(*keys, day, "salt").distinct(), history, keys, day
    )
    join_keys = [*keys, day, "salt"]
    return salted.join(as_of_lookup.repartition(*join_keys), join_keys, "left").drop(
        "salt"
    )
