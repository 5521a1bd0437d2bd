"""Detect vacancies that were closed and then reposted under a new link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from hirelake.functions.dates import UNKNOWN_DATE
from hirelake.operators.hierarchy import resolve_hierarchy
from hirelake.operators.latest import join_as_of
from hirelake.session import checkpoint_rows
from hirelake.vacancy import VACANCY_KEY

_JOB_KEY = ["source", "name", "company"]


def with_predecessors(vacancies: DataFrame, within_days: int) -> DataFrame:
    """Find each vacancy's ``previous_link``: the same job's latest closure as of its posting day.

    Closures are deduplicated per job and day and then matched with an as-of join, which avoids a
    many-to-many join between vacancies with a common title.
    """
    closures = (
        vacancies.filter("status = 'closed' AND name != '' AND company != ''")
        .filter(
            (col("date_created") > UNKNOWN_DATE) & expr("date_created < date_closed")
        )
        .groupBy(*_JOB_KEY, "date_closed")
        .agg(expr("min(link) AS previous_link"))
        .withColumn("day", col("date_closed"))
    )
    postings = vacancies.selectExpr(*_JOB_KEY, "link", "date_created AS day")
    is_recent = datediff("day", "date_closed") <= within_days
    return join_as_of(postings, closures, _JOB_KEY, "day").select(
        *VACANCY_KEY, when(is_recent, col("previous_link")).alias("previous_link")
    )


def build_repost_chains(vacancies: DataFrame, within_days: int = 30) -> DataFrame:
    """Return each vacancy with its predecessor, ``first_link`` and number of ``reposts``.

    Most vacancies are not part of a chain, so they are excluded from the iterative traversal.
    """
    vacancies = checkpoint_rows(
        vacancies.selectExpr(*_JOB_KEY, "link", "status", "date_created", "date_closed")
    )
    postings = checkpoint_rows(with_predecessors(vacancies, within_days))
    chain_nodes = (
        postings.filter("previous_link IS NOT NULL")
        .selectExpr(
            "source",
            "stack(2, link, previous_link, previous_link, NULL) AS (link, previous_link)",
        )
        .groupBy(*VACANCY_KEY)
        .agg(F.max("previous_link").alias("previous_link"))
        .selectExpr(
            "struct(source, link) AS node",
            "IF(previous_link IS NULL, NULL, struct(source, previous_link AS link)) AS parent",
            "previous_link",
        )
    )
    original_postings = postings.filter("previous_link IS NULL")
    return (
        resolve_hierarchy(chain_nodes)
        .filter("previous_link IS NOT NULL")
        .selectExpr(
            "node.*", "previous_link", "root.link AS first_link", "depth AS reposts"
        )
        .unionByName(
            original_postings.selectExpr("*", "link AS first_link", "0 AS reposts")
        )
    )
