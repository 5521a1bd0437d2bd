"""Parse salary and experience ranges from the cleaned lines of a Russian job description."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from hirelake.functions.expressions import let
from hirelake.functions.text import null_if_empty

# Monthly salaries in roubles outside this range are treated as typos.
LOWEST_SALARY, HIGHEST_SALARY = 10_000, 5_000_000

_PAY_LABEL = "(?iu)^(?:зарплата|оклад|доход):"
_AMOUNT = r"(\d(?: ?\d){0,11})"
# Capture groups: 1 and 2 'from A to B' or 'from A'; 3 and 4 'A-B'; 5 'up to B';
# 6 a single amount; 7 the thousands suffix.
_PAY = (
    f"{_PAY_LABEL} ?(?:от ?{_AMOUNT}(?: ?до ?{_AMOUNT})?|{_AMOUNT} ?[-–] ?{_AMOUNT}"
    rf"|до ?{_AMOUNT}|{_AMOUNT}) ?(тыс\.)? ?(?:₽|руб).*"
)
_YEARS = r"(?iu)(?<!\d)(?<!\d[.,])(\d{1,2})(?:\+|[-–](\d{1,2}))? (?:года?|лет)(?![\p{L}\p{Nd}])"


def valid_salary_or_null(amount: Column) -> Column:
    """Return the amount if it is a plausible monthly salary, otherwise null."""
    return when(amount.between(LOWEST_SALARY, HIGHEST_SALARY), amount).cast("int")


def pay_range(lines: Column) -> Column:
    """Parse ``salary_from`` and ``salary_to`` in roubles from the first line with a salary label.

    Returns null if there is no such line or it contains no rouble amount.
    """

    def parse_line(line: Column) -> Column:
        multiplier = when(regexp_extract(line, _PAY, 7) == "", 1).otherwise(1000)

        def extract_amount(group_refs: str) -> Column:
            digits = replace(regexp_replace(line, _PAY, group_refs), lit(" "))
            return null_if_empty(digits).cast("bigint") * multiplier

        amounts = extract_amount("$1$3$6").alias("salary_from"), extract_amount(
            "$2$4$5$6"
        ).alias("salary_to")
        return when(line.rlike(_PAY), struct(*amounts))

    return let(get(F.filter(lines, lambda line: line.rlike(_PAY_LABEL)), 0), parse_line)


def experience_range(lines: Column) -> Column:
    """Parse ``min_years`` and ``max_years`` from the first line that gives years of experience."""

    def parse_line(line: Column) -> Column:
        min_years, max_years = (
            null_if_empty(regexp_extract(line, _YEARS, group)).cast("int")
            for group in (1, 2)
        )
        return when(
            line.isNotNull(),
            struct(min_years.alias("min_years"), max_years.alias("max_years")),
        )

    experience_lines = F.filter(
        lines, lambda line: line.rlike(_YEARS) & line.rlike("(?iu)опыт")
    )
    return let(get(experience_lines, 0), parse_line)
