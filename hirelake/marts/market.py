"""Vacancy counts and time-to-close metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lead, product, trim, when

from hirelake.functions.dates import UNKNOWN_DATE
from hirelake.functions.text import fill_unknown

# Maps each standard mart to its grouping expression over the core rows.
STANDARD_MARTS = {
    "source": "source",
    "company": "company",
    "location": "location",
    "level": "level",
    "direction": "direction",
    "status": "status",
    "month": "left(string(date_created), 7)",
}


def standard_marts(core: DataFrame) -> DataFrame:
    """Compute counts and mean days open per ``mart`` and ``value``, for all marts in one pass."""
    stack_args = ", ".join(f"'{mart}', {expr}" for mart, expr in STANDARD_MARTS.items())
    return (
        core.selectExpr(
            f"stack({len(STANDARD_MARTS)}, {stack_args}) AS (mart, value)",
            "status",
            "datediff(date_closed, date_created) AS days",
        )
        .groupBy("mart", F.expr("coalesce(value, 'unknown') AS value"))
        .agg(
            F.expr("count(*) AS vacancies"),
            F.expr("count_if(status = 'existing') AS open_vacancies"),
            F.expr("count_if(status = 'closed') AS closed_vacancies"),
            F.expr(
                "avg(days) FILTER (WHERE status = 'closed' AND days >= 0) AS avg_days_open"
            ),
        )
    )


def rollup(vacancies: DataFrame) -> DataFrame:
    """Roll up counts by source, company and location; ``depth`` counts the grouped dimensions."""
    dimensions = ["source", "company", "location"]
    # An uncounted placeholder row guarantees a grand total even when the input is empty.
    placeholder_df = vacancies.sparkSession.range(1, numPartitions=1).select()
    return (
        vacancies.withColumns(
            {name: fill_unknown(trim(name)) for name in dimensions[1:]}
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
            F.expr("count(company) AS vacancies"),
            F.expr("count_if(status = 'existing') AS open_vacancies"),
        )
        .filter("vacancies > 0 OR depth = 0")
        .fillna("all")
        .selectExpr("depth", *dimensions, "vacancies", "open_vacancies")
    )


def compute_daily_flow(vacancies: DataFrame) -> DataFrame:
    """Count opened, closed and still-open vacancies per source and calendar day.

    Vacancies with unknown or inconsistent dates are excluded.
    """
    events_expr = """
        stack(2, date_created, true, IF(status = 'closed', date_closed, NULL), false)
        AS (event_day, opens)"""
    day_window = Window.partitionBy("source").orderBy("event_day")
    return (
        vacancies.filter(col("date_created") != UNKNOWN_DATE)
        .filter("status != 'closed' OR date_closed >= date_created")
        .selectExpr("source", events_expr)
        .filter("event_day IS NOT NULL")
        .groupBy("source", "event_day")
        .agg(
            F.expr("count_if(opens) AS opened"), F.expr("count_if(NOT opens) AS closed")
        )
        .withColumns(
            {
                "open_at_end": F.expr("sum(opened - closed)").over(day_window),
                "next_event": lead("event_day").over(day_window),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(event_day, coalesce(next_event - 1, event_day))) AS day",
        )
        .selectExpr(
            "source",
            "day",
            "IF(day = event_day, opened, 0) AS opened",
            "IF(day = event_day, closed, 0) AS closed",
            "open_at_end",
        )
    )


def compute_survival_curves(core: DataFrame, censor_date: Column) -> DataFrame:
    """Compute Kaplan-Meier curves per level, right-censoring open vacancies at ``censor_date``."""
    end_date = when(col("status") == "closed", col("date_closed")).otherwise(
        censor_date
    )
    level_window = Window.partitionBy("level")
    conditional_survival = F.expr("1 - closed / at_risk")
    return (
        core.withColumn("days", datediff(end_date, "date_created"))
        .filter("days >= 0")
        .groupBy("level", "days")
        .agg(
            F.expr("count(*) AS ended"), F.expr("count_if(status = 'closed') AS closed")
        )
        .withColumn("at_risk", F.sum("ended").over(level_window.orderBy(desc("days"))))
        .filter("closed > 0")
        .withColumn(
            "survival", product(conditional_survival).over(level_window.orderBy("days"))
        )
        .selectExpr("level", "days", "at_risk", "closed", "survival")
    )
