"""Publishing the core layer, as one wide table and as dimensions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hirelake.history.versions import current_rows
from hirelake.marts.core import build_core_rows
from hirelake.operators.sizing import broadcast_if_small
from hirelake.plans.checks import require_none, require_unique
from hirelake.plans.log_storage import next_row_id
from hirelake.session import checkpoint_rows, run_concurrently, new_scratch_dir
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY

DIMENSIONS = ["company", "location", "level", "direction"]

_MEMBER_KEY = ["dimension", "member_id"]


def _build_core(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_rows(read_input(spark, data_dir, "raw_vacancies"), gather=True)
    return build_core_rows(current, read_lexicon(spark, data_dir))


def core_table(spark: SparkSession, output_dir: str) -> Table:
    """The table ``core``, in which analysts find every vacancy of every site."""
    return Table(spark, f"{output_dir}/core", order_by=VACANCY_KEY)


def refresh_core(
    core: Table,
    log: Table,
    classify: Callable[[DataFrame, DataFrame | None], DataFrame],
    rules: str,
    also: DataFrame | None = None,
) -> DataFrame:
    """Classify the vacancies with log rows that are new to ``core``, and return what was written.

    ``also`` names further vacancies to work out. ``classify`` makes core rows from the current
    rows and the keys of the touched vacancies. ``rules`` is a digest of whatever decides how every
    vacancy reads: if it has changed, all are classified and the keys are None.
    """
    basis = {"rules": rules, "log": (log.position() or {}).get("recreated")}
    before = core.position() or {}
    reached = {"basis": basis, "row_id": next_row_id(log)}
    unique = partial(require_unique, keys=VACANCY_KEY)
    if before.get("basis") != basis:
        return core.replace(classify(current_rows(log.read()), None), unique, reached)
    touched = log.read().filter(col("row_id") >= before["row_id"]).select(*VACANCY_KEY)
    touched = touched if also is None else touched.union(also.select(*VACANCY_KEY))
    touched = broadcast_if_small(touched.distinct())
    rows = classify(current_rows(log.read(matching=touched)), touched)
    return core.upsert(rows, touched, unique, reached)


def raw_to_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``core`` from the raw log: one cleaned and classified row per vacancy.

    The old table stays until the new one's keys have proved unique.
    """
    table = core_table(spark, output_dir or new_scratch_dir(spark, "core"))
    return table.replace(
        _build_core(spark, data_dir),
        partial(require_unique, keys=VACANCY_KEY),
        position={},
    )


def _member_id(value: str) -> str:
    """An id follows from the value alone: it never changes, and facts get it without a join."""
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def _unpivot_dimensions(
    vacancies: DataFrame, technologies: DataFrame, suffix: str, name: str
) -> DataFrame:
    """The non-null values of the columns ``<dimension><suffix>``, as ``dimension`` and ``name``."""
    pairs = ", ".join(f"'{dimension}', {dimension}{suffix}" for dimension in DIMENSIONS)
    return (
        vacancies.selectExpr(
            f"stack({len(DIMENSIONS)}, {pairs}) AS (dimension, {name})"
        )
        .union(technologies.selectExpr("'technology'", f"technology{suffix}"))
        .filter(f"{name} IS NOT NULL")
    )


def _require_referential_integrity(
    facts: DataFrame, members: DataFrame, dimensions: list[str]
) -> None:
    pairs = ", ".join(f"'{dimension}', {dimension}_id" for dimension in dimensions)
    keys = facts.selectExpr(
        f"stack({len(dimensions)}, {pairs}) AS (dimension, member_id)"
    )
    strays = keys.dropna().distinct().join(members, _MEMBER_KEY, "left")
    require_none(strays.filter("value IS NULL"), "keys without a member")


def publish_dimensions(core: DataFrame, output_dir: str) -> DataFrame:
    """Write the members and the facts that refer to them; return each member in use with its count.

    Members are published first and never removed, so every published key resolves at any time.
    """
    spark = core.sparkSession
    core = checkpoint_rows(core)
    stacks = core.selectExpr(*VACANCY_KEY, "explode(stack) AS technology")

    table = Table(spark, f"{output_dir}/dimension_members", partition_by=["dimension"])
    values = _unpivot_dimensions(core, stacks, "", "value")
    if table.exists():
        values = values.union(table.read().select("dimension", "value"))
    members = table.replace(
        values.distinct().selectExpr("*", f"{_member_id('value')} AS member_id"),
        check=partial(require_unique, keys=_MEMBER_KEY),
    )

    def publish_keys(name: str, rows: DataFrame, columns: list[str]) -> DataFrame:
        ids = {f"{column}_id": expr(_member_id(column)) for column in columns}
        facts = Table(spark, f"{output_dir}/{name}", order_by=VACANCY_KEY)
        resolve = partial(
            _require_referential_integrity, members=members, dimensions=columns
        )
        return facts.replace(rows.withColumns(ids).drop(*columns), check=resolve)

    vacancies, technologies = run_concurrently(
        spark,
        partial(publish_keys, "vacancies", core.drop("stack"), DIMENSIONS),
        partial(publish_keys, "vacancy_technologies", stacks, ["technology"]),
    )
    return (
        _unpivot_dimensions(vacancies, technologies, "_id", "member_id")
        .groupBy(*_MEMBER_KEY)
        .agg(expr("count(*) AS vacancies"))
        .join(members, _MEMBER_KEY)
        .select("dimension", "value", "member_id", "vacancies")
    )


def core_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the core layer as a star schema for BI tools, with ids that stay across loads."""
    output_dir = output_dir or new_scratch_dir(spark, "dimensions")
    return publish_dimensions(_build_core(spark, data_dir), output_dir)
