"""Size-aware helpers for broadcasting, repartitioning and collecting DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hirelake.session import checkpoint_with_aggregate

BROADCAST_BYTES = 16 * 2**20
SPLIT_BYTES = 128 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, derived from the input files without scanning them."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint to shared storage; return the result and whether it is small enough to broadcast.

    Catalyst's estimate is unreliable here: it uses compressed file sizes, which can be 100x smaller.
    """
    rows, size_bytes = checkpoint_with_aggregate(
        rows, "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    )
    return rows, size_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup's measured size is small, otherwise a sort-merge join."""
    rows, is_small = checkpoint_and_check_size(rows)
    return broadcast(rows) if is_small else rows.hint("merge")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Input that already has enough splits is returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) < parallelism * SPLIT_BYTES
        and len(rows.inputFiles()) < parallelism
    ):
        return rows.repartition(parallelism)
    return rows


def distinct_values(rows: DataFrame, column: str, at_most: int = 100_000) -> list:
    """Collect the sorted distinct values of a low-cardinality column, e.g. partition day or source."""
    values = [row[0] for row in rows.select(column).distinct().take(at_most + 1)]
    if len(values) > at_most:
        raise ValueError(f"{column} has more than {at_most} distinct values")
    return sorted(values)
