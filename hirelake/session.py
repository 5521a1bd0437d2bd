"""Spark session setup and helpers for storing intermediate data in a shared directory."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with adaptive execution enabled. The cluster sets master and resources."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("hirelake").config(map=config).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def checkpoint_with_aggregate(
    rows: DataFrame, agg_expr: str
) -> tuple[DataFrame, object]:
    """Checkpoint ``rows`` and return them with a SQL aggregate computed in the same pass."""
    observation_name = uuid.uuid4().hex
    observed = rows.observe(observation_name, expr(agg_expr).alias("total"))
    rows = checkpoint_rows(observed)
    metric = observed._jdf.queryExecution().observedMetrics().get(observation_name)
    # Spark may drop the observation along with a plan that turns out to be empty.
    return rows, (
        metric.get().get(0)
        if metric.isDefined()
        else rows.selectExpr(agg_expr).first()[0]
    )


def staged(
    rows: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back, for iterative jobs.

    A checkpoint would retain the optimizer's size estimate, which every join multiplies until
    planning stalls. Files give Spark the actual size to use when choosing join strategies, and
    also allow column and partition pruning.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_dir(spark, "pass")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``staged`` function that writes to a temporary directory, deleted on exit.

    Use ``staged`` directly for any result that must outlive the block. Within the block, shuffle
    files are cleaned up after each action.
    """
    folder = new_scratch_dir(spark, "passes")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield partial(staged, folder=folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
