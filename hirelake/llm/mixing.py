"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's rate is the expected number of copies of each document needed for the source to reach
its target share of the mix. Each document is hashed to a uniform value, and the Poisson inverse
CDF with that mean gives its copy count. The copies are then ordered by a second hash. Sampling is
deterministic, so a retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from hirelake.functions.expressions import let, unique_column_name
from hirelake.llm.batches import get_shuffle_partitions
from hirelake.llm.groups import quoted
from hirelake.operators.skew import salted_join
from hirelake.session import staged

# Each source's rate row takes 50 bytes, so this limits the broadcast to 5 MB.
BROADCAST_SOURCES = 100_000
_COPIES_PER_CHUNK = 32
# Counts more than this many standard deviations from the mean have probability below 2**-53.
_MAX_STD_DEVIATIONS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target source weights and shuffle the result.

    Adds ``target_weight``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``, replacing any
    existing columns with those names. All other columns pass through.

    Shares are measured in ``size``, by default the character length of ``text``, and the mix is
    ``epochs`` times as large as the input. ``weights`` need not sum to 1. Unlisted sources are
    dropped, and weights for sources without documents are ignored. If ``weights`` is omitted,
    each source is weighted by ``size ** (1 / temperature)``, which upsamples small sources.

    A null ``source`` is treated as a separate source, and a null or empty text has size 1. Rows
    with the same ``doc_id`` get equal copy counts; rows with a null id are sampled by their text.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    size = greatest(length("text") if size is None else size, lit(1))
    join_key = unique_column_name(docs, "source_key")
    count_col = unique_column_name(docs, "draw")
    keyed = docs.withColumn(join_key, unhex(sha2(to_json(struct("source")), 256)))
    sources = keyed.groupBy(join_key, "source").agg(
        F.sum(size).cast("double").alias("size")
    )
    sources = staged(
        sources.select(
            join_key, "size", _source_weight(weights, temperature).alias("weight")
        )
    )
    num_sources, total_size, total_weight, max_weight_ratio = sources.selectExpr(
        "count(*)",
        "zeroifnull(sum(size))",
        "sum(weight)",
        "zeroifnull(max(weight / size))",
    ).first()
    total_weight = total_weight or 1.0
    scale = epochs * total_size / total_weight
    rates = sources.select(
        join_key,
        (col("weight") / total_weight).alias("target_weight"),
        (col("weight") / col("size") * scale).alias("rate"),
    )

    added_cols = ["target_weight", "rate", "copy", "shuffle_key"]
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    if num_sources <= BROADCAST_SOURCES:
        with_rates = keyed.drop(*added_cols).join(broadcast(rates), join_key)
    else:
        with_rates = salted_join(keyed.drop(*added_cols), rates, [join_key], [doc_hash])
    probability = shiftrightunsigned(doc_hash, 11) / 2.0**53
    with_counts = with_rates.withColumn(
        count_col, poisson_quantile(col("rate"), probability)
    )
    copies = _replicate_rows(
        with_counts,
        col(count_col),
        doc_hash,
        max_weight_ratio * scale > _COPIES_PER_CHUNK,
    )
    copies = copies.withColumn("shuffle_key", xxhash64(doc_hash, "copy"))
    return _sort_by_shuffle_key(
        copies.select(*map(quoted, docs.drop(*added_cols).columns), *added_cols)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Probability masses are summed relative to that of the smallest plausible count and normalized
    by their total. This avoids underflow for large means and takes O(sqrt(mean)) steps.
    """
    margin = _MAX_STD_DEVIATIONS * sqrt(mean)
    min_count = greatest(floor(mean - margin), lit(0))
    counts = sequence(min_count + 1, ceil(mean + margin) + _MAX_STD_DEVIATIONS)

    def scan_cdf(target: Column) -> Column:
        def make_state(mass: Column, total: Column, quantile: Column) -> Column:
            return struct(
                mass.alias("mass"), total.alias("total"), quantile.alias("found")
            )

        def accumulate(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            quantile = when(acc["total"] <= target, count).otherwise(acc["found"])
            return make_state(mass, acc["total"] + mass, quantile)

        return aggregate(counts, make_state(lit(1.0), lit(1.0), min_count), accumulate)

    return let(
        probability * scan_cdf(lit(0.0))["total"],
        lambda target: scan_cdf(target)["found"],
    )


def _source_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", 1 / temperature)
    cases = (
        when(col("source").eqNullSafe(name), float(weights[name])) for name in weights
    )
    return coalesce(*cases, lit(0.0))


def _replicate_rows(
    rows: DataFrame, count: Column, doc_hash: Column, use_chunks: bool
) -> DataFrame:
    """Explode to one row per ``copy``. Chunking spreads heavily upsampled rows across tasks."""

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return explode(when(start < end, sequence(start, end - 1, lit(step))))

    if not use_chunks:
        return rows.withColumn("copy", explode_range(lit(0), count, 1))
    chunks = rows.withColumn("copy", explode_range(lit(0), count, _COPIES_PER_CHUNK))
    chunks = chunks.repartition(get_shuffle_partitions(rows), doc_hash, "copy")
    chunk_start = col("copy")
    return chunks.withColumn(
        "copy",
        explode_range(chunk_start, least(chunk_start + _COPIES_PER_CHUNK, count), 1),
    )


def _sort_by_shuffle_key(rows: DataFrame) -> DataFrame:
    """Sort globally without a sampling pass: keys are uniform, so equal ranges are balanced."""
    num_partitions = get_shuffle_partitions(rows)
    high_bits = shiftright("shuffle_key", 32) + 2**31
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
