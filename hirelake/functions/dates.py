"""Parsers for the sites' posting date formats, and helpers for raw-table date conventions."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    lit,
    lower,
    month,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    to_date,
    try_element_at,
    when,
)

from hirelake.functions.expressions import map_literal, let
from hirelake.functions.text import null_if_empty, normalize_whitespace

# Sentinel for unknown dates in raw tables and exports.
UNKNOWN_DATE = datetime.date(1970, 1, 1)

# Month names as they appear in dates; the Russian names are in the genitive case.
RUSSIAN_MONTHS = (
    "января февраля марта апреля мая июня июля августа сентября октября ноября декабря"
).split()
ENGLISH_MONTHS = (
    "january february march april may june july august september october november december"
).split()

_MONTH_NUMBERS = {
    name[:3]: str(number)
    for names in (RUSSIAN_MONTHS, ENGLISH_MONTHS)
    for number, name in enumerate(names, start=1)
}
_RUSSIAN_MONTH = "|".join(rf"{name}|{name[:3]}\.?" for name in RUSSIAN_MONTHS)
_ENGLISH_MONTH = "|".join(f"{name}|{name[:3]}" for name in ENGLISH_MONTHS)
_DAY = r"(?<day>\d{1,2})"
_YEAR = r"(?<year>(?!0000)\d{4})"
_TIME = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


@dataclass(frozen=True)
class DateFormats:
    """Accepted date formats, matched against lowercase, whitespace-normalized text."""

    calendar_forms: tuple[str, ...]
    days_ago_form: str
    day_names: dict[str, int]


RUSSIAN_FORMATS = DateFormats(
    calendar_forms=(
        rf"^{_DAY} (?<month>{_RUSSIAN_MONTH})(?: {_YEAR}(?: ?г\.)?)?$",
        rf"^(?<day>\d\d)\.(?<month>\d\d)\.{_YEAR}$",
        rf"^{_YEAR}-(?<month>\d\d)-(?<day>\d\d)(?i:{_TIME})?$",
    ),
    days_ago_form="(?:день|дня|дней) назад",
    day_names={"сегодня": 0, "вчера": 1, "позавчера": 2},
)
RUSSIAN_OR_ENGLISH_FORMATS = DateFormats(
    calendar_forms=(
        *RUSSIAN_FORMATS.calendar_forms,
        rf"^(?<month>{_ENGLISH_MONTH}) {_DAY}, {_YEAR}$",
        rf"^{_DAY} (?<month>{_ENGLISH_MONTH}) {_YEAR}$",
    ),
    days_ago_form=f"{RUSSIAN_FORMATS.days_ago_form}|days? ago",
    day_names={**RUSSIAN_FORMATS.day_names, "today": 0, "yesterday": 1},
)


def _parse_calendar_date(
    text: Column, run_date: Column, formats: DateFormats
) -> Column:
    def build_date_string(parts: Column) -> Column:
        year = coalesce(null_if_empty(parts[0]), F.year(run_date).cast("string"))
        month_number = try_element_at(
            map_literal(_MONTH_NUMBERS, "string"), parts[1].substr(1, 3)
        )
        return concat(
            year, lit("-"), coalesce(month_number, parts[1]), lit("-"), parts[2]
        )

    candidates = [
        when(
            text.rlike(pattern),
            regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in formats.calendar_forms
    ]
    return let(split(coalesce(*candidates), "-"), build_date_string).try_cast("date")


def _parse_relative_date(
    text: Column, run_date: Column, formats: DateFormats
) -> Column:
    keyword_offset = try_element_at(map_literal(formats.day_names, "int"), text)
    numeric_offset = regexp_extract(
        text, rf"^(\d{{1,3}}) (?:{formats.days_ago_form})$", 1
    )
    return date_sub(
        run_date, coalesce(keyword_offset, null_if_empty(numeric_offset).cast("int"))
    )


def parse_date(
    text: Column | str, run_date: Column | str, formats: DateFormats
) -> Column:
    """Parse the entire text as a date, returning null instead of raising on invalid input.

    Relative dates are resolved against ``run_date``, which also supplies a missing year.
    """
    return let(
        lower(normalize_whitespace(text)),
        lambda normalized: coalesce(
            _parse_calendar_date(normalized, run_date, formats),
            _parse_relative_date(normalized, run_date, formats),
        ),
    )


def iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    return regexp_substr(text, lit(rf"^{_YEAR}-\d\d-\d\d\z")).try_cast("date")


def null_if_unknown_date(date: Column | str) -> Column:
    """Replace the ``UNKNOWN_DATE`` sentinel with null."""
    return nullif(date, lit(UNKNOWN_DATE))


def fill_unknown_date(date: Column | str) -> Column:
    """Replace null with the ``UNKNOWN_DATE`` sentinel."""
    return coalesce(date, lit(UNKNOWN_DATE))


def year_month(date: Column | str) -> Column:
    """Return the yyyyMM partition key as an integer, e.g. 202401."""
    return F.year(date) * 100 + month(date)


def is_on_days(timestamp_col: str, days: Sequence[datetime.date] | None) -> Column:
    """Return a predicate for timestamps that fall on one of ``days``; None matches all rows.

    A redundant range filter is included because only it can be pushed down to the file scan.
    """
    if not days:
        return lit(days is None)
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (min(days), max(days) + datetime.timedelta(1))
    )
    return (
        (col(timestamp_col) >= start)
        & (col(timestamp_col) < end)
        & to_date(timestamp_col).isin(*days)
    )
