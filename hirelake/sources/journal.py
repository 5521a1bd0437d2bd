"""Store small job and table metadata records on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Entries are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, relative to this directory."""
        depth = len(pattern.split("/"))
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        root = paths[0].toString().rsplit("/", depth)[0]
        return sorted(f",{joined}".split(f",{root}/")[1:])

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        target = self._path(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"another writer has created {target.toString()}")

    def move(self, name: str, folder: str) -> None:
        """Move an entry to another directory on the same file system, keeping its name."""
        target = self._hadoop_path(folder, name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise OSError(f"could not move {name} to {folder}")

    def _path(self, name: str):
        return self._hadoop_path(self._root, name)


class Journal:
    """An append-only log of JSON records numbered from 1, stored one per file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Count records by binary search, since listing the directory slows down as it grows."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def record(self, number: int) -> dict:
        """Return the record with this sequence number, or an empty dict for 0."""
        return json.loads(self._folder.read_text(_file_name(number))) if number else {}

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        return self.record(len(self))

    def add(self, record: dict, after: int | None = None) -> None:
        """Append a record. Fail if ``after`` is given and is no longer the latest record number."""
        number = (len(self) if after is None else after) + 1
        text = json.dumps(record, ensure_ascii=False, indent=2, default=str)
        self._folder.create_text(_file_name(number), text)


def _file_name(number: int) -> str:
    return f"{number:08}.json"
