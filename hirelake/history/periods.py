"""Build validity periods (SCD Type 2) for each vacancy's classified attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bitwise_not, col, expr, lead, lit, struct

from hirelake.history.versions import (
    nullify_cancel_values,
    repartition_by_vacancy,
    aggregate_versions,
)
from hirelake.marts.core import classify_vacancies
from hirelake.operators.lexicon import Lexicon
from hirelake.operators.running import with_earlier_max, with_earlier_sum
from hirelake.operators.sizing import repartition_if_small
from hirelake.operators.skew import split_hot_keys
from hirelake.session import checkpoint_rows
from hirelake.vacancy import VACANCY_KEY, VERSION_KEY

PERIOD_VALUES = [
    "name",
    "location",
    "company",
    "level",
    "direction",
    "stack",
    "salary",
    "status",
]


def _classify_log(log: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Classify log rows into a ``state`` struct, dropping descriptions before later shuffles."""
    df = repartition_if_small(nullify_cancel_values(log))
    return classify_vacancies(df, lexicon, "sign", "row_id", "date_of_download").select(
        *VERSION_KEY,
        "sign",
        "row_id",
        col("date_of_download").alias("valid_from"),
        struct(*PERIOD_VALUES).alias("state"),
    )


def _filter_up_to_current_version(versions: DataFrame, in_blocks: bool) -> DataFrame:
    if in_blocks:
        version_desc = bitwise_not("version")
        with_later_max = with_earlier_max(
            versions, "best_later", "net_sign", VACANCY_KEY, version_desc
        )
        return with_later_max.filter("greatest(net_sign, best_later) > 0")
    current_version = expr("max(IF(net_sign > 0, version, NULL))").over(
        Window.partitionBy(*VACANCY_KEY)
    )
    return versions.withColumn("current", current_version).filter("version <= current")


def _with_valid_to(period_starts: DataFrame, in_blocks: bool) -> DataFrame:
    if in_blocks:
        version_desc = bitwise_not("version")
        ordered_start = struct(version_desc.alias("order"), "valid_from")
        with_next_start = with_earlier_max(
            period_starts, "next", ordered_start, VACANCY_KEY, version_desc
        )
        return with_next_start.withColumn("valid_to", col("next.valid_from"))
    version_window = Window.partitionBy(*VACANCY_KEY).orderBy("version")
    return period_starts.withColumn("valid_to", lead("valid_from").over(version_window))


def _build_periods(log: DataFrame, in_blocks: bool) -> DataFrame:
    """Build periods from a classified log. Without blocks, all steps share one sort by version."""

    def project_and_maybe_checkpoint(df: DataFrame) -> DataFrame:
        df = df.select(*VERSION_KEY, "valid_from", "state")
        return checkpoint_rows(df) if in_blocks else df

    states = project_and_maybe_checkpoint(
        _filter_up_to_current_version(aggregate_versions(log), in_blocks).filter(
            "row_id IS NOT NULL"
        )
    )
    versioned_state = struct("version", "state")
    with_previous = with_earlier_max(
        states, "before", versioned_state, VACANCY_KEY, "version", in_blocks
    )
    period_starts = project_and_maybe_checkpoint(
        with_previous.filter("before.state IS DISTINCT FROM state")
    )
    numbered_periods = with_earlier_sum(
        period_starts, "earlier", lit(1), VACANCY_KEY, "version", in_blocks
    )
    return _with_valid_to(numbered_periods, in_blocks).selectExpr(
        *VACANCY_KEY,
        "int(earlier + 1) AS period",
        "version",
        "valid_from",
        "valid_to",
        "state.*",
    )


def build_core_periods(log: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per vacancy and run of consecutive versions with equal ``PERIOD_VALUES``.

    Includes every version with a state row up to the current one, even if cancelled. A period runs
    from its first version's download date to the start of the next; the last is open-ended.

    Rows are classified first and then shuffled once. Hot keys (vacancies with too many rows for
    one task) are aggregated by version and processed in blocks.
    """
    regular_rows, hot_rows = (
        _classify_log(df, lexicon) for df in split_hot_keys(log, VACANCY_KEY)
    )
    return _build_periods(repartition_by_vacancy(regular_rows), in_blocks=False).union(
        _build_periods(hot_rows, in_blocks=True)
    )
