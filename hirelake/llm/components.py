"""Distributed connected components for graphs too large for one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import Batches, rebatch_by_rows, map_groups
from hirelake.operators.skew import deterministic_salt
from hirelake.session import Stage

LINK_SCHEMA = pa.schema([("id", pa.int64()), ("parent", pa.int64())])


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(
    links: DataFrame, stage: Stage, links_at_once: int = 2**19
) -> DataFrame:
    """Return each node's ``id`` and ``component``, given edges between ``id`` and ``parent``.

    A component is identified by its smallest id, which has no output row of its own. Each
    iteration packs the edges into full batches and contracts every batch into star graphs. Where
    stars still overlap, a node's children are reassigned to its parent, and multiple parents of
    one node are merged. This halves path lengths without ever collecting all children of a node.
    """

    def contract_batches(batches: Batches) -> Batches:
        return map(_contract_to_stars, rebatch_by_rows(batches, links_at_once))

    while True:
        links = stage(links)
        num_partitions = links.count() // links_at_once + 1
        links = stage(
            links.coalesce(num_partitions).mapInArrow(
                contract_batches, from_arrow_schema(LINK_SCHEMA)
            )
        )
        unconverged_df = _find_unconverged_nodes(links)
        if not unconverged_df.count():
            return links.selectExpr("id", "parent AS component")
        grandparents_df = unconverged_df.selectExpr(
            "id AS parent", "explode(child_salts) AS salt", "above"
        )
        reparented_df = (
            links.withColumn("salt", deterministic_salt("id"))
            .join(grandparents_df, ["parent", "salt"], "left")
            .selectExpr("id", "coalesce(above, parent) AS parent")
        )
        links = map_groups(
            reparented_df,
            ["id"],
            lambda batch, offsets: _contract_to_stars(batch),
            LINK_SCHEMA,
        )


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([links["id"], links["parent"]]), return_inverse=True
    )
    parents = ids[find_component_roots(len(ids), *endpoints.reshape(2, -1))]
    return pa.record_batch([ids[ids != parents], parents[ids != parents]], LINK_SCHEMA)


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children."""
    parents_df = links.select(
        col("parent").alias("id"), deterministic_salt(links["id"]).alias("salt")
    )
    return (
        links.unionByName(parents_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("parent").alias("above"),
            count("parent").alias("parents"),
            collect_set("salt").alias("child_salts"),
        )
        .where("parents > 1 OR parents = 1 AND size(child_salts) > 0")
    )
