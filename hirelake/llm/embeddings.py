"""Detect near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (LSH).

For unit vectors, cosine similarity c corresponds to distance sqrt(2 - 2c). Each hash table
projects a vector onto Gaussian directions and quantises the results to form a bucket key.
Candidates that share a bucket are then verified by exact cosine similarity.

By the triangle inequality, vectors within half the threshold angle of a common anchor are all
linked to each other. Links in such a clique are counted without pairwise comparison, so a large
group of duplicates takes linear time. All other candidates are compared in tiles, which return
link counts instead of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, mode, when

from hirelake.llm.batches import (
    Batches,
    make_batch_udf,
    records_to_batch,
    iter_group_slices,
    map_groups,
)
from hirelake.llm.components import connected_components, find_component_roots
from hirelake.llm.groups import (
    find_later_occurrences,
    deduplicate_by_key,
    with_group_aggregates,
)
from hirelake.llm.shingles import generate_hash_multipliers
from hirelake.llm.tiles import (
    BLOCK_LOAD,
    TILE_KEY,
    build_comparison_tiles,
    count_pairwise_intersections,
    with_first_members,
)
from hirelake.operators.skew import salted_join
from hirelake.session import Stage, staged, staging

_BUCKET_ENTRY_SCHEMA = pa.schema([("key", pa.int64()), ("id", pa.int64())])
_LINK_COUNT_SCHEMA = pa.schema(
    [("id", pa.int64()), ("parent", pa.int64()), ("n_links", pa.int64())]
)
_VECTORS_PER_BATCH = 256
# Prevents rounding errors from admitting a pair just below the threshold to a clique.
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class StableHash:
    """Similarity threshold and LSH parameters for candidate generation.

    More ``projections`` per table reduce false positives in each bucket but require more tables.
    Add about three for every tenfold increase in the number of vectors. ``miss`` is the false
    negative rate for a pair exactly at the threshold; it drops sharply for more similar pairs.

    ``tables_at_once`` limits shuffle file size and ``block_vectors`` limits tile size. Neither
    affects the result.
    """

    cosine: float = 0.95
    projections: int = 22
    width: float = 2.0
    miss: float = 1e-3
    tables_at_once: int = 48
    block_vectors: int = 256

    @property
    def tables(self) -> int:
        """The number of hash tables needed to keep the false negative rate within ``miss``."""
        ratio = self.width / math.sqrt(max(2 - 2 * self.cosine, 1e-12))
        boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_term
        return math.ceil(
            math.log(self.miss) / math.log1p(-(collision_prob**self.projections))
        )


def find_near_duplicate_vectors(
    df: DataFrame, method: StableHash = StableHash()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    ``n_links`` counts the other vectors found with a cosine similarity of at least
    ``method.cosine``, computed in double precision. ``component_id`` is the smallest id in the
    connected component, and that vector is the one kept.

    Vectors of different dimensions are never linked. Null, empty and zero vectors have no links,
    nor do vectors with a null or non-finite element. Rows are deduplicated by id, keeping the
    greatest embedding. Rows with a null id have no links and are kept. Other columns are ignored.
    """
    df = df.select(col("vec_id").cast("long"), "embedding")
    vectors_df = deduplicate_by_key(df, "vec_id", "embedding").selectExpr(
        "vec_id AS id", "embedding"
    )
    with staging(df.sparkSession) as stage:
        buckets_df = _find_shared_buckets(vectors_df, method, stage)
        candidates_df = stage(_with_cliques(vectors_df, buckets_df, method, stage))
        anchor_links_df = candidates_df.selectExpr("id", "label AS parent")
        clique_counts_df = with_group_aggregates(
            anchor_links_df, "parent", "id", expr("count(*) - 1 AS n_links")
        )
        tile_counts_df = _count_links(
            build_comparison_tiles(buckets_df, candidates_df, stage), method
        )
        counts_df = stage(tile_counts_df.unionByName(clique_counts_df))
        components_df = connected_components(
            counts_df.filter("id != parent").drop("n_links"), stage
        )
        return staged(
            vectors_df.select("id")
            .join(
                counts_df.groupBy("id").agg(F.sum("n_links").alias("n_links")),
                "id",
                "left",
            )
            .join(components_df, "id", "left")
            .unionByName(df.filter("vec_id IS NULL").select(), allowMissingColumns=True)
            .selectExpr(
                "id AS vec_id",
                "zeroifnull(n_links) AS n_links",
                "coalesce(component, id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so squaring cannot overflow."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


def _pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    """Compute cosine similarities between the rows of a matrix, or of each matrix in a stack."""
    vectors = _rescale_vectors(vectors)
    dot_products = vectors @ vectors.swapaxes(-1, -2)
    squared_norms = dot_products.diagonal(axis1=-2, axis2=-1)
    return dot_products / np.sqrt(
        squared_norms[..., None] * squared_norms[..., None, :]
    )


def _iter_matrices_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for the finite, non-zero vectors, grouped by dimension."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dim)
        )
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        yield indices[is_valid], matrix[is_valid]


def _find_shared_buckets(
    vectors_df: DataFrame, method: StableHash, stage: Stage
) -> DataFrame:
    """Return all but the first member of each bucket, processing a few hash tables per pass.

    A vector's bucket keys take more space than the vector itself, but few of them collide. Each
    pass keeps only the collisions and frees its shuffle files, so disk usage does not grow with
    the number of tables.
    """
    pass_dfs = []
    for start in range(0, method.tables, method.tables_at_once):
        tables = slice(start, start + method.tables_at_once)
        compute_entries = partial(_compute_bucket_entries, method=method, tables=tables)
        pass_dfs.append(
            stage(
                find_later_occurrences(
                    vectors_df, ["id"], compute_entries, _BUCKET_ENTRY_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, pass_dfs)


def _compute_bucket_entries(
    batches: Batches, method: StableHash, tables: slice
) -> Batches:
    """Yield the bucket ``key`` and ``id`` of each vector for each selected hash table."""
    shape = (method.tables, method.projections)
    directions = {}
    shifts = np.random.RandomState(0).uniform(size=shape)[tables]
    multipliers = (
        generate_hash_multipliers("cells", math.prod(shape))
        .view(np.int64)
        .reshape(shape)[tables]
    )
    table_salts = generate_hash_multipliers("tables", method.tables).view(np.int64)[
        tables
    ]
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            vectors = batch.slice(start, _VECTORS_PER_BATCH)
            for indices, matrix in _iter_matrices_by_dimension(vectors["embedding"]):
                dim = matrix.shape[1]
                matrix = _rescale_vectors(matrix)
                if dim not in directions:
                    all_directions = np.random.RandomState(1).randn(dim, *shape)
                    directions = {dim: all_directions[:, tables].copy()}
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                projected = np.tensordot(
                    unit_vectors / method.width, directions[dim], axes=1
                )
                cells = np.floor(projected + shifts).astype(np.int64)
                keys = (cells * multipliers).sum(axis=2) + table_salts * dim
                ids = vectors["id"].to_numpy()[indices].repeat(len(table_salts))
                yield pa.record_batch([keys.ravel(), ids], _BUCKET_ENTRY_SCHEMA)


def _with_cliques(
    vectors_df: DataFrame, buckets_df: DataFrame, method: StableHash, stage: Stage
) -> DataFrame:
    """Return vectors that share a bucket, labelled with their clique's anchor or their own id.

    A vector's candidate anchor is the most frequent first member across its buckets.
    """
    min_cosine = math.sqrt((1 + method.cosine) / 2) + _CLIQUE_MARGIN

    def is_close_to_anchor(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            is_close = np.zeros(len(batch), bool)
            for indices, matrix in _iter_matrices_by_dimension(batch):
                is_close[indices] = (
                    _pairwise_cosines(matrix.reshape(len(indices), 2, -1))[:, 0, 1]
                    >= min_cosine
                )
            yield pa.array(is_close)

    anchor = mode("first_id", deterministic=True).alias("anchor")
    candidates_df = stage(
        vectors_df.join(with_first_members(buckets_df).groupBy("id").agg(anchor), "id")
    )
    anchors_df = candidates_df.selectExpr("id AS anchor", "embedding AS centre")
    vector_pair = when(
        F.size("embedding") == F.size("centre"), concat("embedding", "centre")
    )
    is_close = make_batch_udf(is_close_to_anchor, pa.bool_())(vector_pair)
    return salted_join(candidates_df, anchors_df, ["anchor"], ["id"]).select(
        "id",
        when(is_close, col("anchor")).otherwise(col("id")).alias("label"),
        lit(BLOCK_LOAD // method.block_vectors).alias("load"),
        "embedding",
    )


def _count_links(tiles_df: DataFrame, method: StableHash) -> DataFrame:
    """Return each vector's cross-clique link count and smallest connected id, per tile.

    A pair can occur in several groups, but is counted only in the one with the smallest leader.
    """

    def count_batch_links(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        leader, low, high, block, ids, label = (
            batch[name].to_numpy() for name in (*TILE_KEY, "block", "id", "label")
        )
        values = batch["embedding"].values.to_numpy()
        bounds = batch["embedding"].offsets.to_numpy()
        records = []
        for tile in iter_group_slices(offsets):
            start, size = tile.start, tile.stop - tile.start
            cosines = _pairwise_cosines(
                values[bounds[start] : bounds[tile.stop]].reshape(size, -1)
            )
            is_linked = (cosines >= method.cosine) & (label[tile] < label[tile, None])
            if low[start] != high[start]:
                is_linked &= block[tile] != block[tile, None]
            if not is_linked.any():
                continue
            groups = [leaders.values.to_numpy() for leaders in batch["leaders"][tile]]
            is_linked &= (
                count_pairwise_intersections(
                    [leaders[leaders < leader[start]] for leaders in groups]
                )
                == 0
            )
            parents = ids[tile][find_component_roots(size, *np.nonzero(is_linked))]
            tile_rows = np.column_stack(
                [ids[tile], parents, is_linked.sum(axis=0) + is_linked.sum(axis=1)]
            )
            records += map(tuple, tile_rows[tile_rows[:, 2] > 0].tolist())
        return records_to_batch(records, _LINK_COUNT_SCHEMA)

    tiles_df = tiles_df.withColumn("length", F.size("embedding"))
    return map_groups(
        tiles_df,
        [*TILE_KEY, "length"],
        count_batch_links,
        _LINK_COUNT_SCHEMA,
        order=["id"],
        turn=col("turn"),
    )
