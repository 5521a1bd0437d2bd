"""Derive vacancy level, direction and cities from lexicon rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from hirelake.functions.text import split_distinct
from hirelake.operators.lexicon import Lexicon
from hirelake.vacancy import VACANCY_KEY


def with_level(vacancies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Normalize ``level`` and record its source in ``basis``: the page's value, else the name."""
    matched = lexicon.with_matches(vacancies, "by_page", "level", "level")
    matched = lexicon.with_matches(matched, "by_name", "level", "name")
    return matched.selectExpr(
        "* EXCEPT (level, by_page, by_name)",
        "coalesce(get(by_page, 0).label, get(by_name, 0).label, 'unknown') AS level",
        """CASE WHEN size(by_page) > 0 THEN 'page'
                WHEN size(by_name) > 0 THEN 'name'
                ELSE 'none' END AS basis""",
    )


def with_direction(vacancies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``direction`` based on the name, the top match's ``entry_id`` and the candidate count."""
    return lexicon.with_matches(vacancies, "rules", "direction", "name").selectExpr(
        "* EXCEPT (rules)",
        "coalesce(get(rules, 0).label, 'other') AS direction",
        "get(rules, 0).entry_id AS entry_id",
        "size(array_distinct(rules.label)) AS candidates",
    )


def extract_cities(vacancies: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per vacancy and city; unmatched places are kept as is with ``known`` false."""
    return (
        vacancies.select(
            *VACANCY_KEY, explode(split_distinct("location", "[,;/]")).alias("place")
        )
        .join(lexicon.best_labels("city"), expr("lower(place) = keyword"), "left")
        .groupBy(*VACANCY_KEY, expr("coalesce(label, place) AS city"))
        .agg(expr("any(label IS NOT NULL) AS known"))
    )
