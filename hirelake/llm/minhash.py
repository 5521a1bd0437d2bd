"""Near-duplicate document detection with min-max hashing and locality-sensitive hashing (LSH).

Each permutation of the shingle hashes yields two signature values, its minimum and its maximum.
Each matches between two sets with probability equal to their Jaccard similarity, so a signature
needs half as many permutations as MinHash. Signature bands are used as bucket keys, and
candidates in the same bucket are verified against their full shingle sets.

Candidate pairs are never materialized. Identical sets are deduplicated, a linear-time first pass
connects groups of near duplicates, and a second pass compares all documents that share a bucket
but are still in different components.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length
from xxhash import xxh3_128_digest

from hirelake.llm.batches import (
    records_to_batch,
    iter_group_slices,
    map_groups,
    make_row_udf,
)
from hirelake.llm.components import (
    LINK_SCHEMA,
    connected_components,
    find_component_roots,
)
from hirelake.llm.groups import find_later_occurrences, deduplicate_by_key, quoted
from hirelake.llm.shingles import generate_hash_multipliers, shingle_set, text_bytes
from hirelake.llm.tiles import (
    BLOCK_LOAD,
    TILE_KEY,
    build_comparison_tiles,
    count_pairwise_intersections,
    overlapping_tiles,
    with_first_members,
)
from hirelake.session import Stage, staged, staging

_SIGNATURE_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)
_SHINGLES_PER_BATCH = 1024
_TEXTS_PER_BLOCK = 128


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``: with
    the defaults, 5e-6 at 80% and 7e-14 at 90%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a signature function (minima, then maxima) for non-empty shingle hash sets."""
        length = self.bands * self.rows
        permutations = generate_hash_multipliers(
            "permutations", (length + 1) // 2
        ).astype(np.uint32)[:, None]

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            values = (shingles >> 32).astype(np.uint32)
            minima = 2**32 - 1
            maxima = 0
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = permutations * values[start : start + _SHINGLES_PER_BATCH]
                minima = np.minimum(permuted.min(axis=1), minima)
                maxima = np.maximum(permuted.max(axis=1), maxima)
            return np.concatenate([minima, maxima])[:length]

        return compute_signature


def find_near_duplicate_groups(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``method.percent``. ``component_id`` is the smallest id in the connected component, and that
    document is kept.

    A text with fewer words than a shingle counts as one shingle. Null texts and texts without
    words are never linked. Rows are deduplicated by id, keeping the maximum text. Rows with a
    null id are never linked and always kept. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    with staging(docs.sparkSession) as stage:
        signatures = stage(
            _compute_signatures(
                unique_docs.union(docs.filter("doc_id IS NULL")), method
            )
        )
        components = _find_components(signatures, unique_docs, method, stage)
        sizes = signatures.select("id", "n_shingles")
        result = sizes.filter("id IS NOT NULL").join(components, "id", "left")
        return staged(
            result.unionByName(
                sizes.filter("id IS NULL"), allowMissingColumns=True
            ).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, method).filter("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_key(docs, "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select(*map(quoted, docs.columns)).union(
        docs.filter("doc_id IS NULL")
    )


def _compute_signatures(docs: DataFrame, method: MinMaxHash) -> DataFrame:
    compute_signature = method.signer()
    shape = (method.bands, method.rows)
    multipliers = generate_hash_multipliers("bands", method.bands * method.rows)

    def fingerprint_text(text: bytes) -> tuple:
        shingles = shingle_set(text, method.shingle_words)
        if not len(shingles):
            return 0, None, None
        buckets = (
            (compute_signature(shingles) * multipliers)
            .reshape(shape)
            .sum(axis=1)
            .view(np.int64)
        )
        return len(shingles), xxh3_128_digest(shingles), buckets

    record = make_row_udf(fingerprint_text, _SIGNATURE_TYPE)(text_bytes()).alias(
        "record"
    )
    return docs.select(col("doc_id").alias("id"), record).select("id", "record.*")


def _find_components(
    signatures: DataFrame, docs: DataFrame, method: MinMaxHash, stage: Stage
) -> DataFrame:
    linkable = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_sets = find_later_occurrences(
        linkable.selectExpr("digest AS key", "id"), ["id"]
    )
    exact_links = stage(duplicate_sets.selectExpr("id", "first_id AS parent"))
    bucket_entries = linkable.join(exact_links, "id", "left_anti").selectExpr(
        "explode(buckets) AS key", "id"
    )
    buckets = stage(find_later_occurrences(bucket_entries, ["id"]))
    load = octet_length("text") + BLOCK_LOAD // _TEXTS_PER_BLOCK
    texts = docs.select(
        col("doc_id").alias("id"), load.alias("load"), text_bytes().alias("text")
    )
    candidate_ids = with_first_members(buckets).select("id").distinct()
    candidates = stage(texts.join(candidate_ids, "id", "left_semi"))

    singletons = candidates.withColumn("label", col("id"))
    first_pass_links = _verify_candidate_links(
        overlapping_tiles(buckets, singletons), method
    )
    components = connected_components(exact_links.union(first_pass_links), stage)
    label = coalesce("component", "id")
    labelled = candidates.join(components, "id", "left").withColumn("label", label)
    second_pass_links = _verify_candidate_links(
        build_comparison_tiles(buckets, labelled, stage), method
    )
    return connected_components(second_pass_links.union(components), stage)


def _verify_candidate_links(tiles: DataFrame, method: MinMaxHash) -> DataFrame:
    """Find the similar pairs in each tile and link each non-root label to its component root."""

    def find_links(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        links, all_labels = [], batch["label"].to_numpy()
        for tile in iter_group_slices(offsets):
            labels, label_idx = np.unique(all_labels[tile], return_inverse=True)
            if len(labels) == 1:
                continue
            sets = [
                shingle_set(text.as_py(), method.shingle_words)
                for text in batch["text"][tile]
            ]
            sizes = np.array([len(shingles) for shingles in sets])
            intersection = count_pairwise_intersections(sets)
            union = sizes + sizes[:, None] - intersection
            left, right = np.nonzero(100 * intersection >= method.percent * union)
            parents = labels[
                find_component_roots(len(labels), label_idx[left], label_idx[right])
            ]
            links += [
                (a, b) for a, b in zip(labels.tolist(), parents.tolist()) if a != b
            ]
        return records_to_batch(links, LINK_SCHEMA)

    projected = tiles.select(*TILE_KEY, "turn", "label", "text")
    return map_groups(projected, TILE_KEY, find_links, LINK_SCHEMA, turn=col("turn"))
