"""Test helpers for building input data and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelake.definitions import sql_definitions
from hirelake.sources.inputs import SCHEMAS
from hirelake.sources.table import Table


def to_arrow_table(rows, schema):
    """Convert dicts or tuples to an Arrow table using a Spark DDL schema string."""
    for spark_type, duckdb_type in {
        "array<string>": "text[]",
        "array<int>": "int[]",
        "timestamp_ntz": "timestamp",
        "<": "(",
        ">": ")",
        ":": "",
    }.items():
        schema = schema.replace(spark_type, duckdb_type)
    empty_table = pa.table(
        duckdb.connect().sql(f"CREATE TABLE shape ({schema}); FROM shape")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(empty_table.schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, empty_table.schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def append_input_file(folder, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        to_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        append_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def make_log_row(row_id, link, version=1, sign=1, **values):
    """Build a versioned log row, defaulting to an open vacancy from the ``bank`` source."""
    download_date = values.get("date_of_download", date(2024, 1, 1))
    return {
        **{
            "row_id": row_id,
            "source": "bank",
            "link": link,
            "version": version,
            "sign": sign,
        },
        **dict.fromkeys(["name", "location", "level", "company", "description"], ""),
        **{
            "date_created": download_date,
            "date_of_download": download_date,
            "inserted_at": datetime(2024, 1, 1),
        },
        **{"status": "existing", **values},
    }


def card(card_id, link, seen_at, **values):
    """Build a listing card row, defaulting to the ``bank`` source."""
    return {
        "card_id": card_id,
        "source": "bank",
        "link": link,
        "seen_at": seen_at,
        **values,
    }


def make_fetch_row(fetch_id, link, fetched_at, **values):
    """Build a fetched description row, defaulting to the ``bank`` source."""
    return {
        "fetch_id": fetch_id,
        "source": "bank",
        "link": link,
        "fetched_at": fetched_at,
    } | values


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    return pa.table(connection.sql(statement))


def run_sql_definition(data_dir, name):
    """Run one of the library's SQL definitions and return its rows as dicts."""
    return run_sql(data_dir, sql_definitions()[name]).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def select_keys(row, *keys):
    """Return a dict containing only the given keys."""
    return {key: row[key] for key in keys}


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_for_comparison(value[key])) for key in sorted(value)
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts match, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_for_comparison,
                rows if isinstance(rows, list) else collect_dicts(rows),
            )
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"


def evaluate_expression(spark, expression, rows, schema):
    """Evaluate a column expression in a Spark task and return the values in input order."""
    return [
        row[0]
        for row in create_df(spark, rows, schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(table_name):
    """Inject a failure between a table's file write and its commit, and expect the block to raise."""
    original_write = Table._write
    original_upsert = Table.upsert

    def inject_failure(written_df):
        raise InterruptedError("stopped by the test")

    def patched_write(table, rows, keeps, position, check=None):
        should_fail = table.path.endswith(f"/{table_name}")
        return original_write(
            table, rows, keeps, position, inject_failure if should_fail else check
        )

    def patched_upsert(table, rows, touched, check=None, position=None):
        should_fail = table.path.endswith(f"/{table_name}")
        return original_upsert(
            table, rows, touched, inject_failure if should_fail else check, position
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", patched_write)
        patch.setattr(Table, "upsert", patched_upsert)
        with pytest.raises(Exception, match="stopped by the test|could not write"):
            yield
