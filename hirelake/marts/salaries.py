"""Salary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from hirelake.functions.dates import UNKNOWN_DATE
from hirelake.operators.running import with_earlier_sum
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import checkpoint_rows

PERCENTILES = [10, 25, 50, 75, 90]

_PEER_GROUP_KEYS = ["direction", "level"]


def by_direction_and_level(core: DataFrame) -> DataFrame:
    """Compute salary statistics per direction and level, with subtotals labeled 'all'.

    The median is exact. Spark's built-in median collects all of a group's values in one task, so
    it is derived from cumulative counts of the distinct salaries instead.
    """
    salary_counts = checkpoint_rows(
        core.groupingSets(
            [
                [*group_keys, "salary"]
                for group_keys in (_PEER_GROUP_KEYS, ["direction"], ["level"], [])
            ],
            *_PEER_GROUP_KEYS,
            "salary"
        )
        .agg(expr("count(*) AS offers"))
        .fillna("all")
    )
    # A zero-count row ensures that the grand total exists even when the input is empty.
    zero_count_row = core.sparkSession.sql("SELECT 'all', 'all', int(NULL), 0L")
    group_stats = (
        salary_counts.union(zero_count_row)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            expr("sum(offers) AS vacancies"),
            expr("sum(IF(salary IS NULL, 0, offers)) AS with_salary"),
            expr("min(salary) AS min_salary"),
            expr("max(salary) AS max_salary"),
            expr("double(sum(CAST(salary AS decimal(10)) * offers)) AS salary_sum"),
        )
    )
    medians = (
        with_earlier_sum(
            salary_counts.filter("salary IS NOT NULL"),
            "lower",
            "offers",
            _PEER_GROUP_KEYS,
            "salary",
        )
        .join(broadcast_if_small(group_stats), _PEER_GROUP_KEYS)
        .filter("with_salary BETWEEN 2 * lower AND 2 * (lower + offers)")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(expr("avg(salary) AS median_salary"))
    )
    return group_stats.join(medians, _PEER_GROUP_KEYS, "left").selectExpr(
        "* EXCEPT (salary_sum, median_salary)",
        "try_divide(salary_sum, with_salary) AS avg_salary",
        "median_salary",
    )


def compute_monthly_percentiles(
    vacancies: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate salary ``PERCENTILES`` per source and posting month.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        vacancies.filter((col("salary") > 0) & (col("date_created") != UNKNOWN_DATE))
        .groupBy("source", expr("trunc(date_created, 'MM') AS month"))
        .agg(
            count("*").alias("vacancies"),
            percentile_approx("salary", quantiles, accuracy).alias("salaries"),
        )
        .select("*", explode(map_from_arrays(lit(PERCENTILES), "salaries")))
        .selectExpr(
            "source", "month", "key AS percentile", "vacancies", "value AS salary"
        )
    )
