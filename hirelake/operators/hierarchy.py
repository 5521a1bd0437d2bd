"""Resolution of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from hirelake.operators.skew import salted_join
from hirelake.session import staged, staging


def resolve_hierarchy(
    nodes: DataFrame, inherit: str | None = None, total: str | None = None
) -> DataFrame:
    """Find the ``root`` and ``depth`` of every ``node`` from its ``parent``.

    A root's parent is null or unknown. Nodes in or below a cycle get a null root and depth, and
    their other results are undefined. The ``inherit`` column is filled from the nearest ancestor
    with a non-null value; the ``total`` column is replaced with the sum over the subtree.
    All other columns pass through unchanged.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes
    log2(n) iterations, and there is never more than one row per node.
    """
    value_cols = [name for name in nodes.columns if name not in ("node", "parent")]
    with staging(nodes.sparkSession) as stage:
        state = stage(
            nodes.selectExpr(
                "node", "parent AS next", "node AS root", "0 AS depth", *value_cols
            )
        )
        unresolved_count, jump_distance = _count_unresolved(state), 1
        while unresolved_count:
            state = stage(_jump_pointers(state, jump_distance, inherit, total))
            previous_count, unresolved_count, jump_distance = (
                unresolved_count,
                _count_unresolved(state),
                jump_distance * 2,
            )
            # Each iteration resolves a node in every unfinished tree; no progress means only cycles remain.
            if unresolved_count == previous_count:
                break
        resolved_exprs = (
            f"IF(next IS NULL, {name}, NULL) AS {name}" for name in ("root", "depth")
        )
        return staged(state.selectExpr("node", *resolved_exprs, *value_cols))


def _count_unresolved(state: DataFrame) -> int:
    return state.filter("next IS NOT NULL").count()


def _jump_pointers(
    state: DataFrame, jump_distance: int, inherit: str | None, total: str | None
) -> DataFrame:
    """Run one pointer-jumping iteration.

    Each input row covers the nodes fewer than ``jump_distance`` hops away, and ``next`` points to
    the ancestor at exactly that distance.
    """
    column_exprs = {name: f"own.{name}" for name in state.columns}
    column_exprs["next"] = "above.next"
    column_exprs["root"] = "coalesce(above.root, own.root)"
    column_exprs["depth"] = f"coalesce({jump_distance} + above.depth, own.depth)"
    if inherit:
        column_exprs[inherit] = f"coalesce(own.{inherit}, above.{inherit})"
    unresolved = state.filter("next IS NOT NULL")
    descendants = unresolved.selectExpr("next", "struct(*) AS own")
    ancestors = state.selectExpr("node AS next", "struct(*) AS above")
    next_state = (
        salted_join(descendants, ancestors, ["next"], ["own.node"], "left")
        .selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
        .unionByName(state.filter("next IS NULL"))
    )
    if not total:
        return next_state
    descendant_totals = unresolved.groupBy(col("next").alias("node")).agg(
        F.sum(total).alias("below")
    )
    return (
        next_state.join(descendant_totals, "node", "left")
        .withColumn(total, col(total) + zeroifnull("below"))
        .drop("below")
    )
