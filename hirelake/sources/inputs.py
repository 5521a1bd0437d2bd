"""Read input tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.lexicon import Lexicon
from hirelake.operators.sizing import SPLIT_BYTES

SCHEMAS = {
    "captures": """
        page_id bigint, url string, html string, source string, term string, kind string,
        captured_at timestamp_ntz""",
    "listing_cards": """
        card_id bigint, source string, term string, link string, name string, location string,
        level string, company string, date_text string, seen_at timestamp_ntz,
        received_at timestamp_ntz""",
    "detail_texts": """
        fetch_id bigint, source string, link string, fetched_at timestamp_ntz, name string,
        tags string, description string""",
    "raw_vacancies": """
        row_id bigint, source string, link string, name string, location string, level string,
        company string, salary int, description string, date_created date,
        date_of_download date, status string, date_closed date, version bigint, sign tinyint,
        inserted_at timestamp_ntz""",
    "export_files": "file_id bigint, source string, file_name string, content string",
    "companies": "company_id bigint, company string, parent_id bigint, industry string",
    "annotations": """
        fetch_id bigint, fold string, level string, direction string, stack array<string>,
        noise_lines array<int>""",
    "task_logs": "line_id bigint, run_id bigint, source string, line string",
    "sites": "source string, base_url string, default_company string",
    "config_files": "file_name string, content string",
    "lexicon": "entry_id bigint, kind string, keyword string, label string, priority int",
    "user_requests": """
        request_id bigint, source string, name_has string, location_has string, level string,
        status string, stack array<string>, date_from date, date_to date, wanted array<string>,
        profile struct<industries: array<string>, skills: array<string>>""",
}
SCHEMAS["extra_cards"] = SCHEMAS["listing_cards"]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lexicon of technologies, levels, directions, section headings and cities."""
    return Lexicon(read_input(spark, data_dir, "lexicon"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files into the input tables' ``file_id``, ``file_name``, ``content`` schema.

    Use this for settings and exports stored in a directory. ``path`` may be a glob pattern.
    """
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS content",
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with up to one split per core in each micro-batch."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    escaped_dir = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", data_dir)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * SPLIT_BYTES
        )
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
