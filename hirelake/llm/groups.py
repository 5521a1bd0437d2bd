"""Grouping and joining on skewed keys, where one hot key may hold a third of all rows."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from hirelake.llm.batches import Batches, rebatch_by_rows, group_offsets
from hirelake.operators.skew import deterministic_salt

_ROWS_PER_BATCH = 2**17


def quoted(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow special characters."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``, dropping null keys.

    The duplicate check reads only the key column, so a table with unique keys is not shuffled.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("rows")).where("rows > 1").isEmpty():
        return df
    row_struct = struct(*map(quoted, df.columns))
    max_row = max_by(row_struct, struct(order_col, xxhash64(to_json(row_struct))))
    return df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to spread out large groups."""
    salted_df = df.withColumn("salt", deterministic_salt(salt_by))
    groups_df = salted_df.groupBy(key).agg(
        collect_set("salt").alias("salt"), *aggregates
    )
    return salted_df.join(
        groups_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def find_later_occurrences(
    df: DataFrame,
    order_cols: Sequence[str],
    expand_fn: Callable[[Batches], Batches] = iter,
    expanded_schema: pa.Schema | None = None,
    earliest_if: str = "false",
) -> DataFrame:
    """Return rows that repeat an earlier ``key``, with the first occurrence as ``first_<column>``.

    ``order_cols`` are integer columns that uniquely order the rows of a key. ``expand_fn`` can
    generate the rows, with schema ``expanded_schema``, from the batches of ``df`` in the same pass.
    The first occurrence of a duplicated key is also returned if it satisfies ``earliest_if``.

    Each batch first finds its own earliest row per key, the leader. Only leaders are shuffled by
    key alone; the other rows then inherit their leader's result. For any key, a task therefore
    receives at most one row per batch, or the rows of a single batch.
    """
    fields = from_arrow_schema(expanded_schema) if expanded_schema else df.schema
    leader_cols = {name: f"lead_{name}" for name in order_cols}
    first_cols = {name: f"first_{name}" for name in order_cols}

    def assign_leaders(batches: Batches) -> Batches:
        for batch in rebatch_by_rows(expand_fn(batches), _ROWS_PER_BATCH):
            batch = batch.sort_by(
                [(name, "ascending") for name in ("key", *order_cols)]
            )
            offsets = group_offsets(batch, ["key"])
            sizes = np.diff(offsets)
            leader_indices = np.repeat(offsets[:-1], sizes)
            is_shared = pa.array(np.repeat(sizes > 1, sizes))
            leader_indices = pa.array(
                leader_indices, mask=leader_indices == np.arange(len(leader_indices))
            )
            for name in order_cols:
                batch = batch.append_column(
                    leader_cols[name], batch[name].take(leader_indices)
                )
            yield batch.append_column("is_shared", is_shared)

    schema = StructType(
        [
            *fields,
            *(StructField(leader_cols[n], fields[n].dataType) for n in order_cols),
        ]
    )
    # Leaders have null leader columns, so all leaders of a key share one window partition.
    peer_window = Window.partitionBy("key", *leader_cols.values()).orderBy(*order_cols)
    peer_window = peer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = {
        first_cols[name]: coalesce(leader_cols[name], first(name).over(peer_window))
        for name in order_cols
    }
    exprs["is_shared"] = col("is_shared") | (count("*").over(peer_window) > 1)
    is_later = " OR ".join(f"{first_cols[name]} != {name}" for name in order_cols)
    leader_window = Window.partitionBy(
        "key", *(coalesce(leader_cols[name], name) for name in order_cols)
    )
    # Sort so that a retried task assigns the same leaders regardless of input row order.
    sorted_df = df.sortWithinPartitions(
        *(n for n in (*order_cols, "key") if n in df.columns)
    )
    return (
        sorted_df.mapInArrow(assign_leaders, schema.add("is_shared", "boolean"))
        .withColumns(exprs)
        .where(f"{is_later} OR is_shared AND ({earliest_if})")
        .withColumn("earliest", F.min(struct(*first_cols.values())).over(leader_window))
        .select(*fields.names, "earliest.*")
    )
