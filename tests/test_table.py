"""Test table publishing and schema alignment for the raw layer."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.plans.site_loads import LEGACY_FIELDS
from hirelake.sources.journal import Journal
from hirelake.sources.raw import align_by_name, align_by_position
from hirelake.sources.table import Table, create_views
from tests.support import collect_dicts, create_df, stopped_before_publishing


@pytest.fixture
def table(spark, output_dir):
    return Table(
        spark, f"{output_dir}/things", partition_by=["part"], order_by=["name"]
    )


def create_sample_df(spark, *rows):
    return create_df(spark, rows, "part int, name string")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    table.replace(create_sample_df(spark))
    assert table.read().dtypes == [("part", "int"), ("name", "string")]
    assert table.read().isEmpty()


def test_rows_are_sorted_within_files(spark, table):
    table.replace(
        create_sample_df(spark, (1, "c"), (1, "a"), (2, "z"), (1, "b")).repartition(3)
    )
    (file,) = Path(table.path).glob("*/part=1/*.parquet")
    assert pq.ParquetFile(file).read()["name"].to_pylist() == ["a", "b", "c"]


def test_replace_partitions_preserves_other_partitions_and_reader_snapshots(
    spark, table
):
    table.replace(create_sample_df(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.replace_partitions(
        snapshot_df.filter("part = 1").selectExpr("part", "'new' AS name"), [1, 2]
    )

    assert collect_sorted_rows(table.read()) == [(1, "new"), (3, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_published_tables_can_be_queried_with_sql(spark, table, output_dir):
    table.replace(create_sample_df(spark, (1, "replaced")))
    table.replace(create_sample_df(spark, (1, "current")))
    Journal(spark, f"{output_dir}/report").add({"rows": 1})

    assert create_views(spark, output_dir) == ["things"]
    assert collect_sorted_rows(spark.sql("SELECT name FROM things")) == [("current",)]


def test_journal_returns_latest_record_at_any_length(spark, output_dir):
    journal = Journal(spark, output_dir)
    for number in range(1, 19):
        journal.add({"number": number})
        assert len(journal) == journal.latest()["number"] == number


def test_interrupted_append_leaves_rows_and_position_unchanged(spark, table):
    table.append(create_sample_df(spark, (1, "a")), position=7)
    with stopped_before_publishing("things"):
        table.append(create_sample_df(spark, (1, "b"), (2, "b")), position=8)
    assert (collect_sorted_rows(table.read()), table.position()) == ([(1, "a")], 7)


def test_append_rejects_schema_mismatch(spark, table):
    table.append(create_sample_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="the table holds"):
        table.append(create_df(spark, [(1, 2)], "part int, name int"))


def test_merge_appends_compacts_fragmented_partitions(spark, table):
    for batch in range(3):
        table.append(
            create_sample_df(spark, (0, "often"), (batch + 1, "once")), position=batch
        )
    expected = collect_sorted_rows(table.read())
    table.merge_appends(max_folders=2)

    assert (collect_sorted_rows(table.read()), table.position()) == (expected, 2)
    assert len(table.read().inputFiles()) == 4


def test_upserts_are_merged_on_read_until_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("hirelake.sources.table._MAX_CHANGE_FOLDERS", 2)
    bulk_df = spark.range(3000).selectExpr("0 AS part", "md5(string(id)) AS name")
    table.replace(
        bulk_df.union(create_sample_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    )
    base_files = set(table.read().inputFiles())
    for keys, rows in [
        ([1, 2], [(1, "e")]),
        ([1, 4], [(4, "f"), (4, "g")]),
        ([2], [(2, "h")]),
    ]:
        table.upsert(
            create_sample_df(spark, *rows), create_df(spark, zip(keys), "part int")
        )

    expected = [(2, "h"), (3, "d"), (4, "f"), (4, "g")]
    assert collect_sorted_rows(table.read().filter("part > 0")) == expected
    assert collect_sorted_rows(
        table.read(matching=create_df(spark, [(1,), (2,)], "part int"))
    ) == [(2, "h")]
    assert base_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="compact"):
        table.append(create_sample_df(spark, (5, "i")))
    table.compact()
    assert collect_sorted_rows(table.read().filter("part > 0")) == expected
    assert len(table.current_folders()) == 4


def test_journal_rejects_conflicting_write(spark, output_dir):
    journal = Journal(spark, output_dir)
    journal.add({"writer": "первый"}, after=0)
    with pytest.raises(FileExistsError):
        journal.add({"writer": "second"}, after=0)
    assert journal.latest() == {"writer": "первый"}


def test_align_by_name_fills_defaults_for_omitted_and_null_columns(spark):
    day = date(2024, 5, 1)
    schema = "date_of_download date, link string, name string, source string"
    assert collect_dicts(
        align_by_name(create_df(spark, [(day, "a", None, "bank")], schema))
    ) == [
        {
            **{
                "source": "bank",
                "link": "a",
                "date_created": day,
                "date_of_download": day,
            },
            **dict.fromkeys(
                ["name", "location", "level", "company", "description"], ""
            ),
            **{
                "salary": None,
                "date_closed": None,
                "status": "existing",
                "version": 1,
                "sign": 1,
            },
        }
    ]


def test_align_by_name_rejects_unknown_and_missing_required_columns(spark):
    with pytest.raises(
        ValueError, match=r"\['colour'\].*\['date_of_download', 'source'\]"
    ):
        align_by_name(create_df(spark, [], "link string, colour string"))


def test_align_by_position_rejects_column_count_mismatch(spark):
    seven_column_df = spark.range(1).selectExpr(
        *(f"id AS c{index}" for index in range(7))
    )
    with pytest.raises(ValueError, match="6 columns, the rows 7"):
        align_by_position(seven_column_df, LEGACY_FIELDS)
