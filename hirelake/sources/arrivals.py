"""Detect new input data by file metadata, since late-arriving rows can have any timestamp."""

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.sources.table import Table

# Above this many new files, the path filter gets too large and the whole table is treated as new.
_MAX_NEW_FILES = 100_000
_FILE_STATUS = re.compile(
    r"path=(.*?); isDirectory.*?length=(\d+).*?modification_time=(\d+)"
)


def fingerprint_inputs(*tables: DataFrame) -> str:
    """Return a hash that changes whenever a file in the input tables is added or replaced."""
    digest = hashlib.sha256()
    for df in tables:
        file_index = (
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .relation()
            .location()
        )
        digest.update(
            repr(
                sorted(_FILE_STATUS.findall(file_index.allFiles().mkString()))
            ).encode()
        )
    return digest.hexdigest()


@contextmanager
def unread_rows(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the rows from input files that have not been processed yet.

    The files are recorded in a table at ``path`` when the block succeeds. After a failure the
    same rows are yielded again, so processing must be idempotent.
    """
    processed_files = Table(rows.sparkSession, path)
    new_paths = None
    files = rows.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    if processed_files.exists():
        files = files.subtract(processed_files.read())
        new_paths = [file.file_path for file in files.take(_MAX_NEW_FILES + 1)]
        if len(new_paths) <= _MAX_NEW_FILES:
            rows = rows.filter(col("_metadata.file_path").isin(new_paths))
            files = files.filter(col("file_path").isin(new_paths))
    yield rows
    if new_paths != []:
        processed_files.append(files)
