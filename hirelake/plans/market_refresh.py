"""End-to-end pipeline from captured pages through the raw, core and mart layers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead

from hirelake.functions.text import fill_unknown
from hirelake.operators.latest import latest
from hirelake.operators.sizing import broadcast_if_small, repartition_if_small
from hirelake.pages.layouts import LAYOUTS
from hirelake.plans import site_runs
from hirelake.plans.layers import build_layers
from hirelake.session import new_scratch_dir
from hirelake.sources.arrivals import fingerprint_inputs
from hirelake.sources.inputs import read_input
from hirelake.sources.journal import Journal
from hirelake.sources.raw import raw_table
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY


def get_latest_observations(raw: DataFrame) -> DataFrame:
    """Return the latest row per vacancy, marked closed on its site's next download date, if any."""
    run_window = Window.partitionBy("source").orderBy("date_of_download")
    runs = raw.select("source", "date_of_download").distinct()
    runs = runs.withColumn("date_closed", lead("date_of_download").over(run_window))
    return (
        latest(
            raw.drop("status", "date_closed", "sign", "ym"),
            VACANCY_KEY,
            ["date_of_download"],
        )
        .join(broadcast_if_small(runs), ["source", "date_of_download"])
        .withColumn("status", expr("IF(date_closed IS NULL, 'existing', 'closed')"))
    )


def build_market_mart(core: DataFrame) -> DataFrame:
    """Count open and closed vacancies per site, company and location."""
    group_columns = (fill_unknown(name).alias(name) for name in ("company", "location"))
    return core.groupBy("source", *group_columns).agg(
        expr("count_if(status = 'existing') AS open_vacancies"),
        expr("count_if(status = 'closed') AS closed_vacancies"),
    )


def pages_to_market_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the market mart directly from the captured pages of all sites.

    Writes ``raw``, ``core`` and ``mart`` under ``market``, each built from the previous layer, and
    tracks progress in the ``layers`` journal. A rerun after a failure skips completed layers.
    """
    market_dir = f"{output_dir or new_scratch_dir(spark, 'market-refresh')}/market"
    captures = repartition_if_small(read_input(spark, data_dir, "captures"))
    raw = raw_table(spark, f"{market_dir}/raw")
    core = Table(spark, f"{market_dir}/core", order_by=VACANCY_KEY)
    mart = Table(spark, f"{market_dir}/mart")

    def write_raw(pages: DataFrame) -> DataFrame:
        cards = site_runs.with_details(
            site_runs.get_latest_run_cards(pages), pages, one_per_run=True
        )
        return raw.replace(
            site_runs.as_raw_rows(cards, read_input(spark, data_dir, "sites"))
        )

    layers = {
        "raw": lambda: site_runs.parse_and_quarantine_pages(
            captures, list(LAYOUTS), market_dir, write_raw
        ),
        "core": lambda: core.replace(get_latest_observations(raw.read())),
        "mart": lambda: mart.replace(build_market_mart(core.read())),
    }
    build_layers(
        layers, Journal(spark, f"{market_dir}/layers"), fingerprint_inputs(captures)
    )
    return mart.read()
