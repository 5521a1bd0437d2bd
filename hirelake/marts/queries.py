"""Entry points for job market queries over the raw vacancy log."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.history.versions import current_rows, get_open_rows
from hirelake.marts import companies, market, requests, salaries, technologies
from hirelake.marts.core import classify_vacancies
from hirelake.sources.inputs import read_input, read_lexicon


def _read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_vacancies")


def _build_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_vacancies(
        current_rows(_read_raw_log(spark, data_dir)), read_lexicon(spark, data_dir)
    )


def company_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancy counts by source, company and location, with subtotals and a grand total."""
    return market.rollup(current_rows(_read_raw_log(spark, data_dir)))


def daily_opened_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and still-open vacancies per source."""
    return market.compute_daily_flow(current_rows(_read_raw_log(spark, data_dir)))


def vacancy_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a vacancy is still open after N days, per level."""
    last_download = (
        _read_raw_log(spark, data_dir).selectExpr("max(date_of_download)").scalar()
    )
    return market.compute_survival_curves(_build_core(spark, data_dir), last_download)


def industry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's percentage of open vacancies per direction."""
    companies_df = read_input(spark, data_dir, "companies")
    return companies.industry_shares(_build_core(spark, data_dir), companies_df)


def company_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open vacancy totals for company groups, including postings by subsidiaries."""
    companies_df = read_input(spark, data_dir, "companies")
    return companies.compute_group_totals(
        companies_df, get_open_rows(_read_raw_log(spark, data_dir))
    )


def top_stack_per_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most in-demand technologies per direction and level."""
    return technologies.top_technologies(_build_core(spark, data_dir))


def stack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in technology demand, by posting month."""
    return technologies.compute_monthly_trend(_build_core(spark, data_dir))


def stack_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring technology pairs; a lift above 1 means more often than by chance."""
    return technologies.compute_technology_pairs(_build_core(spark, data_dir))


def frequent_stack_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent technology itemsets with at least 2% support among a direction's stacks."""
    return technologies.find_frequent_stacks(_build_core(spark, data_dir))


def salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary range, mean and exact median per direction and level, with subtotals."""
    return salaries.by_direction_and_level(_build_core(spark, data_dir))


def salary_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's salary premium, where 1 is typical for the direction and level."""
    return technologies.compute_salary_premiums(_build_core(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per source and posting month using mergeable quantile sketches."""
    return salaries.compute_monthly_percentiles(
        current_rows(_read_raw_log(spark, data_dir))
    )


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra vacancies each job seeker would qualify for with one more technology."""
    requests_df = read_input(spark, data_dir, "user_requests")
    return requests.find_missing_skills(_build_core(spark, data_dir), requests_df)


def personal_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten open vacancies per job seeker, by industry experience and skills."""
    companies_df = read_input(spark, data_dir, "companies")
    requests_df = read_input(spark, data_dir, "user_requests")
    return requests.best_offers(_build_core(spark, data_dir), companies_df, requests_df)
