"""Publishing marts. Each is a partition of its table, and so can be read alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.history.versions import current_rows
from hirelake.marts import market
from hirelake.marts.core import classify_vacancies
from hirelake.marts.requests import select_requested_rows
from hirelake.plans.checks import DataCheckError
from hirelake.session import new_scratch_dir
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.sources.table import Table


def _build_core(spark: SparkSession, data_dir: str, gather: bool = False) -> DataFrame:
    current = current_rows(read_input(spark, data_dir, "raw_vacancies"), gather)
    return classify_vacancies(current, read_lexicon(spark, data_dir))


def require_complete(marts: DataFrame, vacancies: int) -> None:
    """Raise unless every standard mart counts exactly so many vacancies."""
    totals = dict(
        marts.groupBy("mart").sum("vacancies").take(len(market.STANDARD_MARTS))
    )
    if any(totals.get(mart, 0) != vacancies for mart in market.STANDARD_MARTS):
        raise DataCheckError(
            f"the core has {vacancies} vacancies, but the marts count {totals}"
        )


def publish_standard_marts(core: DataFrame, output_dir: str) -> DataFrame:
    """Replace the table ``standard_marts``, provided that each mart accounts for every vacancy."""
    table = Table(
        core.sparkSession, f"{output_dir}/standard_marts", partition_by=["mart"]
    )
    return table.replace(
        market.standard_marts(core),
        check=lambda marts: require_complete(marts, core.count()),
    )


def standard_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboards' counts and days open by site, company, level and four more cuts."""
    output_dir = output_dir or new_scratch_dir(spark, "standard-marts")
    return publish_standard_marts(_build_core(spark, data_dir), output_dir)


def user_requested_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request_id: int | None = None,
) -> DataFrame:
    """Give each saved request, or just one, a mart of the vacancies and columns it asks for."""
    output_dir = output_dir or new_scratch_dir(spark, "user-marts")
    core = _build_core(spark, data_dir, gather=True)
    requests = read_input(spark, data_dir, "user_requests")
    table = Table(spark, f"{output_dir}/user_marts", partition_by=["request_id"])
    if request_id is None:
        return table.replace(select_requested_rows(core, requests))
    request = requests.filter(col("request_id") == request_id)
    return table.replace_partitions(select_requested_rows(core, request), [request_id])
