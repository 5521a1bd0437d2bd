"""Schema, column defaults and storage layout of the raw layer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.dates import year_month
from hirelake.sources.table import Table


class Field(NamedTuple):
    """A column definition. ``default`` is the SQL expression used for missing or null values."""

    name: str
    type: str
    default: str | None = None


# The defaults make a row the first version of an open vacancy.
RAW_FIELDS = (
    Field("source", "string"),
    Field("link", "string"),
    Field("name", "string", "''"),
    Field("location", "string", "''"),
    Field("level", "string", "''"),
    Field("company", "string", "''"),
    Field("salary", "int", "NULL"),
    Field("description", "string", "''"),
    Field("date_created", "date", "date_of_download"),
    Field("date_of_download", "date"),
    Field("status", "string", "'existing'"),
    Field("date_closed", "date", "NULL"),
    Field("version", "bigint", "1"),
    Field("sign", "int", "1"),
)
RAW_COLUMNS = [field.name for field in RAW_FIELDS]
# Additional column in logs built from captured pages.
TAGS_FIELD = Field("tags", "string", "''")


def align_by_name(df: DataFrame, fields: Sequence[Field] = RAW_FIELDS) -> DataFrame:
    """Align ``df`` to a schema by column name, using defaults for missing columns and nulls."""
    input_columns = set(df.columns)
    unknown = input_columns - {field.name for field in fields}
    missing = {field.name for field in fields if field.default is None} - input_columns
    if unknown or missing:
        raise ValueError(
            f"unknown columns: {sorted(unknown)}; missing ones: {sorted(missing)}"
        )

    def build_column_expr(field: Field) -> str:
        value = field.name if field.name in input_columns else "NULL"
        return f"coalesce(CAST({value} AS {field.type}), {field.default or 'NULL'}) AS {field.name}"

    return df.selectExpr(*map(build_column_expr, fields))


def align_by_position(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Align ``df`` to a schema by position. Raise ``ValueError`` if the column counts differ."""
    if len(df.columns) != len(fields):
        raise ValueError(
            f"the table has {len(fields)} columns, the rows {len(df.columns)}"
        )
    return align_by_name(df.toDF(*(field.name for field in fields)), fields)


def with_download_month(df: DataFrame) -> DataFrame:
    """Add ``ym``, the partition column of the raw tables."""
    return df.withColumn("ym", year_month("date_of_download"))


def raw_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by download month and sorted by link within each file."""
    return Table(spark, path, partition_by=["ym"], order_by=["link"])
