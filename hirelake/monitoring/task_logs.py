"""Parsing of collector task logs.

A header line starts with a timestamp, logger and level, and begins a new log entry. All other
lines, such as stack traces, are continuation lines of the preceding entry in the same run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    split,
)

from hirelake.functions.expressions import evaluate_once
from hirelake.functions.text import null_if_empty
from hirelake.operators.running import with_earlier_max

_HEADER_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d [0-2]\d:[0-5]\d:[0-5]\d,\d{3}"
    r"(?= - [^ ]+ - [A-Z]+ - )"
)

# Predicates matching the messages that mark the end of a run.
RUN_FAILED = "startswith(message, 'task failed')"
RUN_FINISHED = "message = 'task finished'"


def _with_logged_at(lines: DataFrame) -> DataFrame:
    """Add the ``logged_at`` timestamp, which is null for non-header lines."""
    timestamp_str = replace(
        regexp_substr("line", lit(_HEADER_PATTERN)), lit(","), lit(".")
    )
    return lines.withColumn(
        "logged_at", evaluate_once(timestamp_str.try_cast("timestamp_ntz"))
    )


def parse_header_lines(lines: DataFrame) -> DataFrame:
    """Parse header lines into ``logged_at``, ``logger``, ``level`` and ``message``."""
    parts = split("line", " - ", 4)
    fields = {"logger": parts[1], "level": parts[2], "message": parts[3]}
    return (
        _with_logged_at(lines)
        .filter("logged_at IS NOT NULL")
        .withColumns(fields)
        .drop("line")
    )


def get_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated continuation lines with their header's line ID in ``head_id``.

    ``head_id`` is null for lines that precede the run's first header.
    """
    masked_lines = _with_logged_at(lines).selectExpr(
        "line_id", "run_id", "source", "IF(logged_at IS NULL, line, NULL) AS line"
    )
    header_id = expr("IF(line IS NULL, line_id, NULL)")
    with_header_id = with_earlier_max(
        masked_lines.distinct(), "head_id", header_id, ["run_id"], "line_id"
    )
    return with_header_id.filter("line IS NOT NULL")


def entries(lines: DataFrame, continuation_lines: DataFrame) -> DataFrame:
    """Return one entry per distinct header, with its continuation lines concatenated in ``extra``."""
    continuation_text = (
        continuation_lines.filter("head_id IS NOT NULL")
        .groupBy("head_id")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_id, line))).line, '\n')"
            )
        )
        .toDF("line_id", "extra")
    )
    return parse_header_lines(lines.distinct()).join(
        continuation_text, "line_id", "left"
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Summarize each run's start and end times, counts and outcome from its log messages."""

    def extract_count(label: str) -> Column:
        digits = regexp_extract("message", rf"^{label}: (\d{{1,9}})\z", 1)
        return null_if_empty(digits).cast("bigint")

    outcome_expr = """
        CASE WHEN any(failed) THEN 'failed'
             WHEN NOT any(finished) THEN 'unfinished'
             WHEN any(level = 'ERROR') THEN 'degraded'
             ELSE 'ok' END AS outcome"""
    message_fields = {
        "cards": extract_count("cards"),
        "saved": extract_count("rows saved"),
        "failed": expr(RUN_FAILED),
        "finished": expr(RUN_FINISHED),
    }
    return (
        parse_header_lines(lines)
        .withColumns(message_fields)
        .drop("logger", "message")
        .distinct()
        .groupBy("run_id", "source")
        .agg(
            expr("min(logged_at) AS started_at"),
            expr("max(logged_at) AS ended_at"),
            expr("coalesce(sum(cards), 0) AS cards"),
            expr("max_by(saved, IF(saved IS NULL, NULL, line_id)) AS rows_saved"),
            expr("count_if(level = 'ERROR') AS errors"),
            expr(outcome_expr),
        )
    )
