"""Exactly-once micro-batch processing.

Spark replays any batch it has not recorded as complete. Each table therefore commits the id of
its last applied batch atomically with that batch's rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hirelake.operators.sizing import broadcast_if_small, distinct_values
from hirelake.session import cached, run_concurrently
from hirelake.sources.table import Table, create_empty_df

BatchHandler = Callable[[DataFrame, int], None]


def run_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every_seconds: int | None,
) -> None:
    """Call ``handler`` with each micro-batch and its id, resuming from the checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).outputMode("update")
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(progress.numInputRows for progress in query.recentProgress):
        # Process an empty batch so that the tables exist for readers before the first file arrives.
        handler(create_empty_df(stream.sparkSession, stream.schema), -1)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to the table."""
    last_batch_id = table.position()
    return last_batch_id is None or last_batch_id < batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently and compact accumulated small appends."""
    if is_batch_pending(table, batch_id):
        table.append(rows, position=batch_id)
        table.merge_appends()


def filter_new_rows(existing: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose keys are not in ``existing``.

    For a small batch, ``existing`` is scanned without being shuffled.
    """
    matched = existing.join(broadcast_if_small(rows.select(*keys)), keys, "left_semi")
    return rows.join(matched, keys, "left_anti")


def filter_to_batch_partitions(
    existing: DataFrame, rows: DataFrame, partition_column: str
) -> DataFrame:
    """Prune ``existing`` to the partitions, such as days, that appear in the batch."""
    return existing.filter(
        col(partition_column).isin(distinct_values(rows, partition_column))
    )


def append_new(table: Table, rows: DataFrame, keys: list[str], batch_id: int) -> None:
    """Append rows with new keys, checking only the batch's values of the last partition column."""
    if table.exists():
        rows = filter_new_rows(
            filter_to_batch_partitions(table.read(), rows, table.partition_by[-1]),
            rows,
            keys,
        )
    append_once(table, rows, batch_id)


def with_deduplication(
    seen_ids_table: Table, id_column: str, handler: BatchHandler
) -> BatchHandler:
    """Wrap ``handler`` so that it receives each id once, in the first batch that contains it.

    Rows sharing an id must be exact duplicates and have a ``day``, the partition column of
    ``seen_ids_table``.
    """

    def process_new_rows(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.distinct()
        if seen_ids_table.exists():
            seen_ids = filter_to_batch_partitions(
                seen_ids_table.read(), batch, "day"
            ).filter(col("batch_id") < batch_id)
            new_rows = filter_new_rows(seen_ids, new_rows, [id_column])
        with cached(new_rows):
            new_ids = new_rows.select(
                id_column, "day", lit(batch_id).cast("bigint").alias("batch_id")
            )
            run_concurrently(
                batch.sparkSession,
                lambda: handler(new_rows, batch_id),
                lambda: append_once(seen_ids_table, new_ids, batch_id),
            )

    return process_new_rows
