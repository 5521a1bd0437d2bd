"""Joins and groupings in which one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from hirelake.functions.expressions import unique_column_name
from hirelake.operators.sizing import checkpoint_and_check_size, get_shuffle_partitions

NUM_SALTS = 1024
BUCKETS_PER_PARTITION = 16
HOT_BUCKET_FACTOR = 4


def deterministic_salt(*columns: Column | str) -> Column:
    """One of ``SALTS`` numbers, the same whenever a task runs again."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """An inner or left join that splits each key's rows by the columns ``spread_by``.

    A row of ``lookup`` is copied only for the salts that ask for it.
    """
    salt = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt, deterministic_salt(*spread_by))
    salted_keys = [*keys, salt]
    wanted = salted.select(*salted_keys).distinct().join(lookup, list(keys))
    # Without its own shuffle, the copy could pull the rows into its partitioning by key alone.
    return salted.join(wanted.repartition(*salted_keys), salted_keys, how).drop(salt)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """A broadcast join if ``lookup`` measures small, and else a ``salted_join``."""
    lookup, is_small = checkpoint_and_check_size(lookup)
    if is_small:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup.hint("merge"), keys, spread_by, how)


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that a shuffle by ``keys`` deals out evenly, and the others; no key is in both.

    The key columns are read once, now, and counted by hash bucket. A bucket far above the mean
    holds a hot key. Only the numbers of such buckets are collected, a few per partition at most.
    """
    buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    bucket = pmod(xxhash64(*keys), lit(buckets))
    sizes = rows.groupBy(bucket.alias("bucket")).count()
    mean = sizes.agg(F.sum("count") / buckets).scalar()
    hot = sizes.filter(col("count") > HOT_BUCKET_FACTOR * mean).collect()
    is_hot = bucket.isin([row.bucket for row in hot])
    return rows.filter(~is_hot), rows.filter(is_hot)
