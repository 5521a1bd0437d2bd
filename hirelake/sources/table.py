"""Output tables with atomic commits."""

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hirelake.operators.sizing import estimate_size_bytes
from hirelake.sources.journal import Folder, Journal

PARQUET = {"format": "parquet"}

_COMMITS_DIR = "_commits"
_MAX_CHANGE_FOLDERS = 32


class Table:
    """Partitioned files under ``path``, with a commit log that tracks the current folders.

    Spark's overwrite deletes the old files before the new ones are committed, and its append can
    fail partway. Every write therefore goes to a new ``load=<id>`` folder and becomes visible only
    once a commit in ``_commits`` lists it. A job that fails earlier leaves the table unchanged, and
    a job can read the partitions it is replacing. Each commit also stores the writer's input
    ``position``, so a restart resumes exactly where it left off.

    ``upsert`` is merge-on-read: it writes only its own rows, which supersede earlier rows by key.

    Only one writer at a time is supported. Replaced folders are retained for active readers;
    ``unused_folders`` lists them for a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        file_format: Mapping[str, object] = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.order_by = list(order_by)
        self.file_format = dict(file_format)
        self._commits = Journal(spark, f"{path}/{_COMMITS_DIR}")

    def exists(self) -> bool:
        """Return whether the table has any commits, even if it has no rows."""
        return len(self._commits) > 0

    def position(self) -> object:
        """Return the last committed input position, or None if no write has provided one."""
        return self._commits.latest().get("position")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the committed rows, optionally filtered to the keys in ``matching``.

        Later writes don't change the returned DataFrame.
        """
        commit = self._commits.latest()
        if not commit:
            raise FileNotFoundError(f"no table has been published at {self.path}")

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        base = filter_by_keys(self._scan(commit, commit["folders"]))
        if not commit.get("changes"):
            return base
        changes = filter_by_keys(self._scan_changes(commit, commit["changes"]))
        unchanged = base.join(changes.filter("_hides"), commit["keys"], "left_anti")
        upserted = _get_latest_changes(changes, commit["keys"]).filter("NOT _hides")
        return unchanged.select(*base.columns).union(upserted.select(*base.columns))

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        position: object = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage.

        ``check`` validates the written rows before the commit and can raise to abort it.
        """
        return self._write(df, lambda folder: False, position, check)

    def append(self, df: DataFrame, position: object = None) -> DataFrame:
        """Append ``df`` atomically and return the written rows, read back from storage."""
        return self._write(df, lambda folder: True, position)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object], position: object = None
    ) -> DataFrame:
        """Drop the partitions whose last partition column is in ``values``, and append ``df``."""
        dropped_values = set(map(str, values))
        return self._write(
            df, lambda folder: _partition_value(folder) not in dropped_values, position
        )

    def upsert(
        self,
        df: DataFrame,
        touched: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        position: object = None,
    ) -> DataFrame:
        """Delete the rows whose keys are in ``touched``, and insert ``df``.

        ``touched`` must be distinct and include every key in ``df``. The table is compacted only
        once pending changes exceed half its size, so the amortized cost of an upsert is
        proportional to its own size. See ``replace`` for ``check`` and the return value.
        """
        version = len(self._commits)
        previous_commit = self._commits.record(version)
        if not previous_commit:
            return self.replace(df, check, position)
        _require_same_columns(df.schema, StructType.fromJson(previous_commit["schema"]))
        changes = (
            df.withColumn("_hides", lit(False))
            .unionByName(
                touched.withColumn("_hides", lit(True)), allowMissingColumns=True
            )
            .withColumn("_commit", lit(version))
        )
        folders = previous_commit.get("changes", [])
        new_folder = f"changes={uuid.uuid4().hex}"
        if len(folders) >= _MAX_CHANGE_FOLDERS:
            previous_changes = _get_latest_changes(
                self._scan_changes(previous_commit, folders), touched.columns
            )
            changes = changes.unionByName(previous_changes)
            folders = []
        changes.hint("rebalance").write.parquet(f"{self.path}/{new_folder}")
        commit = previous_commit | {
            "keys": touched.columns,
            "changes": [*folders, new_folder],
        }
        commit["position"] = (
            previous_commit["position"] if position is None else position
        )
        upserted = self._scan_changes(commit, [new_folder]).filter(
            f"_commit = {version} AND NOT _hides"
        )
        written = upserted.select(*df.columns)
        if check:
            check(written)
        self._commits.add(commit, after=version)
        pending_bytes = estimate_size_bytes(
            self._scan_changes(commit, commit["changes"])
        )
        if 2 * pending_bytes > estimate_size_bytes(
            self._scan(commit, commit["folders"])
        ):
            self.compact()
        return written

    def compact(self) -> None:
        """Merge pending upsert changes into the table's base folders."""
        if self._commits.latest().get("changes"):
            self.replace(self.read())

    def merge_appends(self, max_folders: int = 32) -> None:
        """Compact partitions that appends have spread over more than ``max_folders`` folders."""
        folder_counts = Counter(
            map(_partition_value, self._commits.latest().get("folders", ()))
        )
        fragmented = [
            value for value, count in folder_counts.items() if count > max_folders
        ]
        if fragmented:
            partition_column = col(self.partition_by[-1]).cast("string")
            self.replace_partitions(
                self.read().filter(partition_column.isin(fragmented)), fragmented
            )

    def current_folders(self) -> list[str]:
        """List the folders that hold the committed rows, for non-Spark readers."""
        commit = self._commits.latest()
        if commit.get("changes"):
            raise ValueError(
                f"compact {self.path} first: its folders lack the latest upserts"
            )
        return [f"{self.path}/{name}" for name in commit.get("folders", ())]

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted data folders, including those of a write in progress."""
        return [f"{self.path}/{name}" for name in self._unused()]

    def archive_unused(self, archive_dir: str) -> None:
        """Move ``unused_folders`` to ``archive_dir``, leaving only current data under ``path``."""
        for name in self._unused():
            Folder(self.spark, self.path).move(name, archive_dir)

    def _unused(self) -> list[str]:
        commit = self._commits.latest()
        existing = {
            *self._folders("load=*"),
            *Folder(self.spark, self.path).names("changes=*"),
        }
        return sorted(
            existing - {*commit.get("folders", ()), *commit.get("changes", ())}
        )

    def _write(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        position: object,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        version = len(self._commits)
        previous_commit = self._commits.record(version)
        retained_folders = list(
            filter(should_retain, previous_commit.get("folders", ()))
        )
        if retained_folders and previous_commit.get("changes"):
            raise ValueError(
                f"compact {self.path} first: its folders lack the latest upserts"
            )
        if retained_folders:
            _require_same_columns(
                df.schema, StructType.fromJson(previous_commit["schema"])
            )

        load_folder = f"load={uuid.uuid4().hex}"
        self._laid_out(df).write.save(
            f"{self.path}/{load_folder}",
            partitionBy=self.partition_by,
            **self.file_format,
        )
        added_folders = self._folders(load_folder)
        commit = {
            "position": (
                previous_commit.get("position") if position is None else position
            ),
            "folders": retained_folders + added_folders,
            "file_format": self.file_format,
            "schema": df.schema.jsonValue(),
        }
        written = self._scan(commit, added_folders)
        if check:
            check(written)
        self._commits.add(commit, after=version)
        return written

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing.

        Rebalancing coalesces small partitions and splits skewed ones, such as a high-volume month.
        """
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        sort_columns = self.partition_by + self.order_by
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _folders(self, load_folder: str) -> list[str]:
        pattern = "/".join(
            [load_folder, *(f"{column}=*" for column in self.partition_by)]
        )
        return Folder(self.spark, self.path).names(pattern)

    def _scan(self, commit: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        columns = schema.fieldNames()
        df = self.spark.read.load(
            [f"{self.path}/{folder}" for folder in folders],
            schema=schema.add("load", "string"),
            basePath=self.path,
            **commit["file_format"],
        )
        return df.selectExpr(*columns)

    def _scan_changes(self, commit: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        schema.add("_hides", "boolean").add("_commit", "integer")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


def create_views(spark: SparkSession, folder: str) -> list[str]:
    """Register snapshot temp views of the tables directly under ``folder``; return their names."""
    commit_dirs = Folder(spark, folder).names(f"*/{_COMMITS_DIR}")
    tables = {
        name: Table(spark, f"{folder}/{name}")
        for name in map(posixpath.dirname, commit_dirs)
    }
    view_names = [name for name, table in tables.items() if table.exists()]
    for name in view_names:
        tables[name].read().createOrReplaceTempView(name)
    return view_names


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    latest_commits = changes.groupBy(*keys).agg(F.max("_commit").alias("_commit"))
    return changes.join(latest_commits, latest_commits.columns, "left_semi")


def _partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _require_same_columns(actual: StructType, expected: StructType) -> None:
    if {field.simpleString() for field in actual} != {
        field.simpleString() for field in expected
    }:
        raise ValueError(
            f"the table holds {expected.simpleString()}, not {actual.simpleString()}"
        )
