"""Technology demand marts. The lexicon bounds the number of technologies and every window's size."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    first,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
)

from hirelake.functions.phrases import valid_salary_or_null
from hirelake.operators.itemsets import (
    find_frequent_itemsets,
    aggregate_baskets,
    count_item_pairs,
)
from hirelake.session import checkpoint_rows


def _group_by_technology(core: DataFrame, *keys: str) -> GroupedData:
    """Group vacancies by ``keys`` and ``technology``; a null technology holds the group total."""
    exploded = core.withColumn("technology", expr("explode(array_append(stack, NULL))"))
    return exploded.groupBy(*keys, "technology")


def _count_vacancies(core: DataFrame, *keys: str) -> DataFrame:
    return _group_by_technology(core, *keys).agg(expr("count(*) AS vacancies"))


def top_technologies(core: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` technologies by open vacancy count for each direction and level."""
    rank_window = Window.partitionBy("direction", "level").orderBy(
        desc("vacancies"), "technology"
    )
    # The group total row ranks first: it has the highest count, and nulls sort first on ties.
    return (
        _count_vacancies(core.filter("status = 'existing'"), "direction", "level")
        .withColumns(
            {
                "rank": row_number().over(rank_window) - 1,
                "total": first("vacancies").over(rank_window),
            }
        )
        .filter(col("rank").between(1, top))
        .selectExpr(
            "direction",
            "level",
            "rank",
            "technology",
            "vacancies",
            "vacancies / total AS share",
        )
    )


def compute_monthly_trend(core: DataFrame) -> DataFrame:
    """Compare each technology's demand with the previous calendar month, for months with postings."""
    with_month = core.withColumn("month", trunc("date_created", "MM")).filter(
        "month IS NOT NULL"
    )
    demand = checkpoint_rows(_count_vacancies(with_month, "month"))
    monthly_totals = demand.filter("technology IS NULL").selectExpr(
        "collect_list(struct(month, vacancies AS total))"
    )
    monthly_shares = (
        demand.filter("technology IS NOT NULL")
        .groupBy("technology")
        .agg(expr("map_from_entries(collect_list(struct(month, vacancies))) AS counts"))
        .select("*", inline(monthly_totals.scalar()))
        .selectExpr(
            "month", "technology", "coalesce(counts[month], 0) AS vacancies", "total"
        )
        .withColumn("share", expr("vacancies / total"))
    )
    previous_row = lag(struct("month", "vacancies", "share"))
    is_consecutive_month = "add_months(before.month, 1) = month"
    return monthly_shares.withColumn(
        "before", previous_row.over(Window.partitionBy("technology").orderBy("month"))
    ).selectExpr(
        "* EXCEPT (total, before)",
        f"IF({is_consecutive_month}, before.share, NULL) AS previous_share",
        f"IF({is_consecutive_month}, vacancies - before.vacancies, NULL) AS change",
    )


def compute_salary_premiums(core: DataFrame) -> DataFrame:
    """Compute each technology's mean salary and its ``premium`` over peer vacancies.

    ``peer_salary`` is the mean salary per direction and level, weighted by the technology's vacancy
    counts. This keeps technologies required mostly in senior roles from showing a false premium.
    """
    peer_keys = ["direction", "level"]
    with_salary = core.filter(valid_salary_or_null(col("salary")).isNotNull())
    peer_mean = expr("max(IF(technology IS NULL, payroll / vacancies, NULL))")
    return (
        _group_by_technology(with_salary, *peer_keys)
        .agg(expr("count(*) AS vacancies"), expr("sum(salary) AS payroll"))
        .withColumn("cell_mean", peer_mean.over(Window.partitionBy(*peer_keys)))
        .filter("technology IS NOT NULL")
        .groupBy("technology")
        .agg(
            expr("sum(vacancies) AS vacancies"),
            expr("sum(payroll) / sum(vacancies) AS avg_salary"),
            expr("sum(cell_mean * vacancies) / sum(vacancies) AS peer_salary"),
        )
        .withColumn("premium", expr("avg_salary / peer_salary"))
    )


def compute_technology_pairs(core: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of technologies."""
    baskets = aggregate_baskets(core, lit("all"), "stack").filter("size(items) > 0")
    return (
        count_item_pairs(baskets)
        .withColumn("total", baskets.selectExpr("double(sum(weight))").scalar())
        .selectExpr(
            "item_a AS technology_a",
            "item_b AS technology_b",
            "together",
            "count_a",
            "count_b",
            "together * total / (double(count_a) * count_b) AS lift",
        )
    )


def find_frequent_stacks(
    core: DataFrame, min_vacancies: int = 3, support_denominator: int = 50
) -> DataFrame:
    """Find frequent sets of two or more technologies per direction.

    A set must occur in at least ``min_vacancies`` vacancies and have a support of at least
    ``1 / support_denominator`` among the direction's non-empty stacks.
    """
    baskets = aggregate_baskets(core, "direction", "stack").filter("size(items) > 0")
    thresholds = (
        baskets.groupBy("group")
        .agg(expr("sum(weight) AS total"))
        .withColumn(
            "min_weight",
            greatest(ceil(col("total") / support_denominator), lit(min_vacancies)),
        )
    )
    return (
        find_frequent_itemsets(baskets, thresholds)
        .filter("size(chosen) > 1")
        .selectExpr(
            "group AS direction",
            "array_join(chosen, ', ') AS technologies",
            "size(chosen) AS size",
            "set_weight AS vacancies",
            "set_weight / total AS support",
        )
    )
