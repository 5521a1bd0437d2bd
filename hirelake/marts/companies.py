"""Vacancy aggregates by industry and company ownership hierarchy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hirelake.operators.hierarchy import resolve_hierarchy
from hirelake.operators.latest import latest
from hirelake.operators.skew import lookup_join


def _company_key() -> Column:
    return expr("lower(trim(company)) AS company_key")


def get_latest_companies(companies: DataFrame) -> DataFrame:
    """Return the latest record per company name, ignoring case and surrounding spaces."""
    keyed_df = companies.select(_company_key(), "company_id", "industry")
    return latest(keyed_df, ["company_key"], ["company_id"])


def with_industry(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``industry`` of each row's ``company``, or null if it is unknown."""
    industries = get_latest_companies(companies).drop("company_id")
    keyed_df = df.select("*", _company_key())
    return lookup_join(keyed_df, industries, ["company_key"], df.columns, "left").drop(
        "company_key"
    )


def industry_shares(core: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each industry's percentage of open vacancies, per direction and overall ('all')."""
    company_counts = (
        core.filter("status = 'existing'").groupBy("direction", "company").count()
    )
    total = F.sum("vacancies").over(Window.partitionBy("direction"))
    return (
        with_industry(company_counts, companies)
        .selectExpr(
            "explode(array(direction, 'all')) AS direction", "industry", "count"
        )
        .groupBy("direction", expr("coalesce(industry, 'unknown') AS industry"))
        .agg(expr("sum(count) AS vacancies"))
        .withColumn("percent", 100 * col("vacancies") / total)
    )


def compute_group_totals(companies: DataFrame, open_vacancies: DataFrame) -> DataFrame:
    """Compute each company's root, inherited industry and open vacancies including subsidiaries.

    A company in or below an ownership cycle has no root and keeps its own values.
    """
    direct_counts = (
        open_vacancies.groupBy(_company_key())
        .count()
        .join(get_latest_companies(companies), "company_key")
        .select("company_id", "count")
    )
    nodes = companies.join(direct_counts, "company_id", "left").selectExpr(
        "company_id AS node",
        "parent_id AS parent",
        "industry AS own_industry",
        "industry",
        "coalesce(count, 0) AS own_vacancies",
        "coalesce(count, 0) AS vacancies",
    )
    return resolve_hierarchy(nodes, inherit="industry", total="vacancies").selectExpr(
        "node AS company_id",
        "root AS root_id",
        "depth",
        "IF(root IS NULL, own_industry, industry) AS industry",
        "own_vacancies",
        "IF(root IS NULL, own_vacancies, vacancies) AS total_vacancies",
    )
