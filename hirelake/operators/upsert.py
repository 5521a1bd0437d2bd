"""Batch upserts into summary tables. ``combine`` aggregates rows to one per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.operators.sizing import broadcast_if_small, distinct_values
from hirelake.sources.table import Table

CombineFn = Callable[[DataFrame], DataFrame]


def upsert_summary_partitions(
    table: Table, batch_df: DataFrame, combine: CombineFn, position: object
) -> None:
    """Upsert a batch by rewriting the affected partitions. Meant for tables with small partitions."""
    if not table.exists():
        table.replace(combine(batch_df), position=position)
        return
    partition_col = table.partition_by[-1]
    affected_partitions = distinct_values(batch_df, partition_col)
    existing_df = table.read().filter(col(partition_col).isin(affected_partitions))
    table.replace_partitions(
        combine(batch_df.unionByName(existing_df)),
        affected_partitions,
        position=position,
    )


def upsert_summary_rows(
    table: Table,
    batch_df: DataFrame,
    keys: list[str],
    combine: CombineFn,
    position: object,
) -> None:
    """Upsert only the summary rows affected by a batch. ``keys`` must include the partition column."""
    if not table.exists():
        table.replace(combine(batch_df), position=position)
        return
    partition_col = table.partition_by[-1]
    affected_keys = broadcast_if_small(batch_df.select(*keys).distinct())
    existing_df = table.read(matching=affected_keys)
    existing_df = existing_df.filter(
        col(partition_col).isin(distinct_values(batch_df, partition_col))
    )
    table.upsert(
        combine(batch_df.unionByName(existing_df)), affected_keys, position=position
    )
