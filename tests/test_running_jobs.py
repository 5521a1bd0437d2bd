"""Test the CLI, flat-file input, the job registry and the shared checkpoint directory."""

import inspect
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hirelake.session import run_concurrently, get_checkpoint_dir, staged
from hirelake.sources.settings import parse_search_terms


def test_staged_files_are_written_to_configured_checkpoint_dir(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
