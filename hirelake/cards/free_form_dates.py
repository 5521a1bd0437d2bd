"""Parse free-form posting dates in multiple languages.

Each distinct text is tokenized and joined to a vocabulary that maps words to language-independent
symbols. The calendar dates 'Posted on 5th of October' and '5 octobre' both become '5 m10'. The
relative date 'twenty-one days ago' becomes 'v20 v1 s86400 -' (see ``date_words``). 'w0' represents
Monday, and '?' an out-of-vocabulary word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
    zeroifnull,
)

from hirelake.cards.date_words import PHRASE_REPLACEMENTS, build_relative_word_symbols
from hirelake.functions.expressions import map_literal
from hirelake.functions.text import normalize_whitespace
from hirelake.operators.skew import lookup_join

# Month and weekday names come from the JVM's locale data. For ambiguous words, the language listed
# first takes precedence. Relative dates and number words are fully supported for the first five.
LANGUAGES = "ru en de fr es uk be kk it pt nl pl cs sv fi hu ro tr bg el id ka hy uz he ar".split()

_CLOCK_TIME = r"\d{1,2}:\d\d(?::\d\d(?:[.,]\d+)?)?(?: ?[+-]\d\d:?\d\d)?"
_DAY = r"(?<day>\d\d?)"
_YEAR = r"(?<year>[12]\d{3})"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_MONTH_NAME = r"m(?<month>\d+)"
_NO_YEAR = r"(?<year>)(?! \d{3})"
# The first matching pattern is used, so numeric dates are parsed day-first where possible.
_CALENDAR_FORMS = (
    f"{_DAY} {_MONTH_NAME} {_YEAR}",
    rf"(?<!\d ){_MONTH_NAME} (?:{_DAY} )?{_YEAR}",
    f"{_YEAR} m?{_MONTH} {_DAY}",
    rf"{_DAY} m?{_MONTH} (?<year>(?:[12]\d)?\d\d)",
    f"{_DAY} {_MONTH_NAME}{_NO_YEAR}",
    f"{_MONTH_NAME} {_DAY}{_NO_YEAR}",
)
# Month-first order applies only to dates with slashes; '12.13.2024' is invalid.
_AMERICAN_FORM = f"{_MONTH} {_DAY} {_YEAR}"

# Each symbol here has a trailing space. An unknown word could be a number, so it must not directly
# precede a unit or number word. A direction marker is required, or '8 hours a day' would match.
_DURATIONS = r"(?:(?:\d+ (?:\d{3} )*|(?:[vx]\d+ )*)[sn]\d+ )++"
_UNKNOWN = r"(?:\? )*+"
_RELATIVE = rf"^(?:{_UNKNOWN}[-+] {_DURATIONS}|(?:{_UNKNOWN}(?=\d))?{_DURATIONS}(?:[-+] )+){_UNKNOWN}$"
_SUM_DURATIONS_SQL = r"""
    aggregate(
        transform(
            regexp_extract_all(regexp_replace(relative, '\\b(\\d+) (?=\\d)', '$1'), '\\w+', 0),
            symbol -> struct(left(symbol, 1) AS kind, double(ltrim('vxsn', symbol)) AS value)
        ),
        struct(0D AS months, 0D AS seconds, 0D AS thousands, double(NULL) AS count),
        (sum, next) -> CASE
            WHEN next.kind = 'n' THEN struct(
                sum.months + coalesce(sum.thousands + sum.count, 1) * next.value AS months,
                sum.seconds, 0D AS thousands, NULL AS count)
            WHEN next.kind = 's' THEN struct(
                sum.months,
                sum.seconds + coalesce(sum.thousands + sum.count, 1) * next.value AS seconds,
                0D AS thousands, NULL AS count)
            WHEN next.kind = 'x' AND next.value > 100 THEN struct(
                sum.months, sum.seconds,
                sum.thousands + greatest(sum.count, 1) * next.value AS thousands, 0D AS count)
            ELSE struct(
                sum.months, sum.seconds, sum.thousands,
                IF(next.kind = 'x', greatest(sum.count, 1) * 100,
                   zeroifnull(sum.count) + next.value) AS count) END
    )"""
_YEAR_SECONDS = 366 * 86400


def build_date_vocabulary(spark: SparkSession) -> DataFrame:
    """Build a lookup table from each ``word`` to its ``calendar`` and ``relative`` symbols."""

    def format_date_sql(language: str, pattern: str) -> str:
        return f"to_csv(struct(day), map('locale', '{language}', 'dateFormat', '{pattern}'))"

    def get_localized_names(pattern: str, symbol_sql: str) -> DataFrame:
        names_sql = ", ".join(
            format_date_sql(language, pattern) for language in LANGUAGES
        )
        return month_starts.selectExpr(
            f"posexplode(array({names_sql})) AS (rank, words)", symbol_sql
        )

    # The first days of the 12 months cover all seven weekdays.
    month_starts = spark.range(1, 13, numPartitions=1).selectExpr(
        "make_date(2001, int(id), 1) AS day"
    )
    relative_entries = explode(map_literal(build_relative_word_symbols(), "string"))
    preferred_symbol_sql = "min_by(symbol, struct(rank, symbol)) FILTER"
    return (
        get_localized_names("MMMM LLLL MMM", "'m' || month(day) AS symbol")
        .union(get_localized_names("EEEE", "'w' || weekday(day)"))
        .union(spark.range(1, numPartitions=1).select(lit(-1), relative_entries))
        .selectExpr(
            "*", r"explode(regexp_extract_all(lower(words), '\\p{L}+', 0)) AS written"
        )
        # Add three-letter abbreviations for Russian and English month names.
        .selectExpr(
            "*",
            "explode(array(written, left(written, IF(symbol LIKE 'm%' AND rank < 2, 3, 99))))",
        )
        .groupBy(col("col").alias("word"))
        .agg(
            expr(f"{preferred_symbol_sql} (WHERE symbol LIKE 'm%') AS calendar"),
            expr(f"{preferred_symbol_sql} (WHERE symbol NOT LIKE 'm%') AS relative"),
        )
    )


def _tokenize_date_texts(texts: DataFrame) -> DataFrame:
    """Tokenize ``date_text`` into ``calendar`` and ``relative`` symbols, ignoring times of day."""
    normalized = reduce(
        lambda text, rule: regexp_replace(text, *rule),
        {_CLOCK_TIME: " ", **PHRASE_REPLACEMENTS}.items(),
        lower(normalize_whitespace("date_text")),
    )
    tokens = posexplode(regexp_extract_all(normalized, lit(r"\p{L}+|\d+"), 0))
    digits_sql = "regexp_substr(word, '[0-9]+')"
    symbols_sql = f"""
        struct(
            place,
            coalesce(calendar, {digits_sql}) AS calendar,
            nullif(coalesce(relative, {digits_sql}, '?'), '') AS relative
        )"""
    return (
        texts.select("date_text", tokens.alias("place", "word"))
        # Safe to broadcast: the vocabulary is a fixed list of about 1,300 words.
        .join(broadcast(build_date_vocabulary(texts.sparkSession)), "word", "left")
        .groupBy("date_text")
        .agg(expr(f"sort_array(collect_list({symbols_sql})) AS symbols"))
        .selectExpr(
            "date_text",
            "array_join(symbols.calendar, ' ') AS calendar",
            "array_join(symbols.relative, ' ') || ' ' AS relative",
        )
    )


def _extract_date_components(texts: DataFrame) -> DataFrame:
    """Parse each text into calendar ``parts``, ``months`` and ``seconds`` ago, or a ``weekday``."""
    calendar = col("calendar")
    relative = col("relative")

    def extract_ymd(pattern: str) -> Column:
        pattern = rf"^.*?\b{pattern}\b.*"
        ymd = regexp_replace(calendar, pattern, "${year}-${month}-${day}")
        return when(calendar.rlike(pattern), ymd)

    def extract_standalone_value(prefix: str) -> Column:
        return regexp_extract(
            relative, rf"^{_UNKNOWN}{prefix}(\d) {_UNKNOWN}$", 1
        ).try_cast("int")

    us_date = when(col("date_text").contains("/"), extract_ymd(_AMERICAN_FORM))
    ymd = coalesce(*map(extract_ymd, _CALENDAR_FORMS), us_date)
    # Offsets of 10,000 years or more exceed the valid date range.
    in_range_sql = f"span.months / 12 + span.seconds / {_YEAR_SECONDS} < 10000"
    sign = expr(f"CASE WHEN {in_range_sql} THEN IF(contains(relative, '+'), -1, 1) END")
    seconds = coalesce(
        sign * col("span.seconds"), extract_standalone_value("d") * 86400
    )
    return (
        _tokenize_date_texts(texts)
        .withColumn("span", when(relative.rlike(_RELATIVE), expr(_SUM_DURATIONS_SQL)))
        .select(
            "date_text",
            split(ymd, "-").try_cast("array<int>").alias("parts"),
            zeroifnull(sign * col("span.months")).cast("int").alias("months"),
            seconds.cast("bigint").alias("seconds"),
            extract_standalone_value("w").alias("weekday"),
        )
    )


def with_free_form_dates(cards: DataFrame) -> DataFrame:
    """Add the date ``parsed`` from ``date_text`` as of ``seen_at``, and its ``wording`` type.

    Both are null if the date is invalid or can't be parsed reliably. As in the strict parsers, a
    missing year defaults to the year of ``seen_at``. A missing day defaults to the first of the
    month, and a two-digit year such as '24' means 2024.
    """
    date_components = _extract_date_components(cards.select("date_text").distinct())
    timestamp_sql = """
        CASE WHEN seconds IS NOT NULL THEN seen_at - make_interval(0, months, 0, 0, 0, 0, seconds)
             WHEN parts IS NOT NULL THEN try_make_timestamp_ntz(
                 coalesce(IF(parts[0] < 100, 2000, 0) + parts[0], year(seen_at)),
                 parts[1], coalesce(parts[2], 1), 0, 0, 0)
             ELSE seen_at - make_dt_interval(pmod(weekday(seen_at) - weekday, 7)) END"""
    wording_sql = """
        CASE WHEN parsed IS NULL THEN NULL
             WHEN seconds IS NOT NULL THEN 'relative'
             WHEN parts IS NOT NULL THEN 'calendar'
             ELSE 'weekday' END AS wording"""
    return (
        lookup_join(cards, date_components, ["date_text"], ["card_id"], "left")
        .withColumn("moment", expr(timestamp_sql))
        .withColumn(
            "parsed", expr("IF(year(moment) BETWEEN 1 AND 9999, date(moment), NULL)")
        )
        .selectExpr(*cards.columns, "parsed", wording_sql)
    )


def parse_free_form_card_dates(cards: DataFrame) -> DataFrame:
    """Apply ``with_free_form_dates`` to the distinct cards with a non-null ``date_text``."""
    dated_cards = cards.filter("date_text IS NOT NULL").select(
        "card_id", "date_text", "seen_at"
    )
    return with_free_form_dates(dated_cards.distinct()).drop("seen_at")
