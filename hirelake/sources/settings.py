"""Parse collector settings: search terms from CSV files, base URLs and professions from JSON files.

The files arrive as rows of ``file_name`` and ``content``. They are written to the shared scratch
directory so that Spark's built-in CSV and JSON readers can parse them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from hirelake.operators.sizing import distinct_values
from hirelake.session import new_scratch_dir

LIVE_TERMS_FILE = "terms.csv"
LIVE_VARIABLES_FILE = "variables.json"

# Matches a quoted field, which must be preserved, or the CR of a CRLF record terminator.
_QUOTED_OR_CR = r'((?<![^,\n\ufeff])"(?:[^"]++|"")*+")|\r(?=\n)'
# Spark's JSON reader stops after the first value. Wrap it in an array to detect trailing content.
_IS_JSON_OBJECT = r"""
    content RLIKE '^\\s*\\{' AND 2 <=> array_size(from_json(
        concat('[', content, ', 0]'),
        'array<string>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ))"""


def _write_partitioned_files(files: DataFrame) -> str:
    """Write the contents to a scratch directory partitioned by file name and return its path."""
    scratch_dir = new_scratch_dir(files.sparkSession, "settings")
    files.select("file_name", "content").write.partitionBy("file_name").text(
        scratch_dir
    )
    return scratch_dir


def parse_search_terms(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``full_name`` for each non-blank first field in the '.csv' files."""
    files = files.filter("endswith(file_name, '.csv')")
    records = files.sparkSession.read.csv(
        _write_partitioned_files(
            files.withColumn("content", regexp_replace("content", _QUOTED_OR_CR, "$1"))
        ),
        schema="full_name string, file_name string",
        multiLine=True,
        lineSep="\n",
        escape='"',
    )
    return records.filter(r"full_name RLIKE '\\P{IsWhite_Space}'").select(
        "file_name", "full_name"
    )


def _parse_variables(files: DataFrame, url_keys: list[str]) -> DataFrame:
    """Return ``file_name``, the given keys and ``terms`` for each file that is a JSON object."""
    # Read professions as strings and parse each separately, so a malformed one can't affect others.
    schema = StructType().add("professions", ArrayType(StringType()))
    for name in (*url_keys, "file_name"):
        schema.add(name, "string")
    documents = files.sparkSession.read.json(
        _write_partitioned_files(files.filter(_IS_JSON_OBJECT)),
        schema=schema,
        multiLine=True,
    )
    names_sql = (
        "transform(professions, item -> from_json(item, 'fullName string').fullName)"
    )
    terms = expr(f"coalesce(array_compact({names_sql}), array())")
    return documents.withColumn("terms", terms).drop("professions")


def parse_site_settings(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the base URL, search terms and validation status for each '.json' file and site."""
    sources = distinct_values(sites, "source")
    url_keys = [f"base_{source}" for source in sources]
    files = files.filter("endswith(file_name, '.json')")
    base_urls = map_from_arrays(
        lit(sources).cast("array<string>"),
        array(*(f"`{key.replace('`', '``')}`" for key in url_keys)).cast(
            "array<string>"
        ),
    )
    return (
        files.select("file_name")
        .join(_parse_variables(files, url_keys), "file_name", "left")
        .select("file_name", explode(base_urls).alias("source", "base_url"), "terms")
        .selectExpr(
            "file_name",
            "source",
            "base_url",
            "coalesce(terms, array()) AS terms",
            """CASE WHEN terms IS NULL THEN 'malformed'
                    WHEN base_url IS NULL THEN 'no_url'
                    WHEN size(terms) = 0 THEN 'no_terms'
                    ELSE 'ok' END AS status""",
        )
    )


def parse_live_csv_terms(files: DataFrame) -> DataFrame:
    """Return each ``term`` in the live CSV file, including duplicates."""
    live_file = files.filter(col("file_name") == LIVE_TERMS_FILE)
    return parse_search_terms(live_file).selectExpr("full_name AS term")


def parse_live_json_terms(files: DataFrame) -> DataFrame:
    """Return each ``term`` in the live JSON file, including duplicates."""
    live_file = files.filter(col("file_name") == LIVE_VARIABLES_FILE)
    return _parse_variables(live_file, []).selectExpr("explode(terms) AS term")
