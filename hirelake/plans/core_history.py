"""Maintain the core layer's history (SCD Type 2) for point-in-time reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hirelake.history.periods import build_core_periods
from hirelake.operators.sizing import broadcast_if_small
from hirelake.plans.checks import require_none
from hirelake.session import new_scratch_dir
from hirelake.sources.arrivals import fingerprint_inputs, unread_rows
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY


def require_one_open_period(periods: DataFrame) -> None:
    """Raise unless every vacancy has exactly one open period (null ``valid_to``)."""
    open_counts = periods.groupBy(*VACANCY_KEY).agg(
        expr("count_if(valid_to IS NULL) AS endless")
    )
    require_none(
        open_counts.filter("endless != 1"), "vacancies without exactly one open period"
    )


def core_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``core_history`` with each vacancy's classified values and their validity periods.

    Later runs recompute only the vacancies in new log files, unless the lexicon has changed.
    """
    output_dir = output_dir or new_scratch_dir(spark, "core-history")
    table = Table(
        spark, f"{output_dir}/core_history", order_by=[*VACANCY_KEY, "period"]
    )
    log = read_input(spark, data_dir, "raw_vacancies")
    lexicon = read_lexicon(spark, data_dir)
    rules_hash = fingerprint_inputs(lexicon.entries)
    with unread_rows(log, f"{table.path}_files") as new_rows:
        if table.position() == rules_hash:
            affected_keys = broadcast_if_small(new_rows.select(*VACANCY_KEY).distinct())
            periods = build_core_periods(
                log.join(affected_keys, VACANCY_KEY, "left_semi"), lexicon
            )
            table.upsert(periods, affected_keys, check=require_one_open_period)
        else:
            table.replace(
                build_core_periods(log, lexicon),
                require_one_open_period,
                position=rules_hash,
            )
    return table.read()
