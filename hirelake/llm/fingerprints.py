"""Document fingerprints by consistent weighted sampling (weighted MinHash), using Spark built-ins.

For each sample, a term's hash determines ``r`` and ``c``, both Gamma(2, 1), and a uniform ``beta``.
A term with weight w gets ``t = floor(ln w / r + beta)`` and the score
``c / exp(r * (t - beta + 1))``. The minimum score selects the sample (Ioffe, 2010). The probability
that two documents share a sample (the same term and t) equals their generalised Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from hirelake.functions.expressions import evaluate_once, let, unique_column_name
from hirelake.llm.groups import quoted

NUM_SAMPLES = 32
# Pruning threshold: min score * total weight is exponential and exceeds it with probability 2e-16.
_HOPELESS = 36.0


def compute_weighted_signatures(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` and a ``signature`` of each full ``text``, with 32 bits per sample.

    Terms are lower-cased, whitespace-separated words weighted by term frequency. Null text is
    treated as empty, and all texts without words share one signature. Rows are deduplicated by
    keys and text, with null treated as a regular key value. Other columns are ignored.

    Terms are counted within each row and scored in the same task, so only signatures are shuffled.
    """
    temp_names = (
        unique_column_name(docs_df, name)
        for name in ("digest", "words", "total", "term", "weight")
    )
    digest, words, total, term, weight = temp_names
    key_cols = [*map(quoted, keys)]
    text = coalesce("text", lit(""))
    hashes = transform(regexp_extract_all(lower(text), lit(r"\S+"), 0), _hash_word)
    sorted_hashes = evaluate_once(sort_array(words)).alias(words)
    terms_df = (
        docs_df.select(*key_cols, xxhash64(text).alias(digest), hashes.alias(words))
        .select(*key_cols, digest, size(words).alias(total), sorted_hashes)
        .select(
            *key_cols,
            digest,
            total,
            inline_outer(_run_length_encode(col(words))).alias(term, weight),
        )
    )
    scores = (
        _sample_score_sql(term, weight, total, sample) for sample in range(samples)
    )
    # A score depends only on the term and its t, so it can be hashed in place of that pair.
    signature = array(*(expr(f"hash(min({score}))") for score in scores)).alias(
        "signature"
    )
    return terms_df.groupBy(*key_cols, digest).agg(signature).drop(digest)


def fingerprint(signature: Column | str) -> Column:
    """Encode a signature as a lower-case hex string, with eight digits per sample."""
    digits = transform(
        signature, lambda sample: F.right(F.hex(sample + lit(2**40)), lit(8))
    )
    return lower(array_join(digits, ""))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two signatures."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return array_size(matches) / array_size(left)


def _hash_word(word: Column) -> Column:
    return xxhash64(word)


def _run_length_encode(items: Column) -> Column:
    """Encode a sorted array as (item, run length) structs."""
    positions = sequence(lit(0), size(items))
    boundaries = F.filter(
        positions, lambda pos: ~get(items, pos).eqNullSafe(get(items, pos - 1))
    )

    def build_runs(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, greatest(size(boundaries) - 1, lit(0)))
        return transform(
            starts, lambda start, i: struct(items[start], boundaries[i + 1] - start)
        )

    return let(boundaries, build_runs)


def _uniform_expressions(term: str, stream: int) -> list[str]:
    bits = f"xxhash64({term} ^ {stream})"
    halves = f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1})"
    return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]


def _sample_score_sql(term: str, weight: str, total: str, sample: int) -> str:
    """Build SQL for a term's score, which is null if a logarithm-free lower bound prunes the term.

    ``r = -ln(u1 u2)`` and ``c = -ln(u3 u4)``. The ratio ``-ln(u1) / r`` is uniform and independent
    of r, so it is used as beta, and the score simplifies to ``c * u2 * (u1 u2) ** t``.
    """
    (u1, u2), (u3, u4) = _uniform_expressions(term, 2 * sample), _uniform_expressions(
        term, 2 * sample + 1
    )
    t = f"floor(ln({u1} / {weight}) / ln({u1} * {u2}))"
    t_is_zero = f"{weight} * {u2} < 1"
    score = f"-ln({u3} * {u4}) * {u2} * IF({t_is_zero}, 1D, pow({u1} * {u2}, {t}))"
    lower_bound = f"(1 - {u3} * {u4}) * {u2} * IF({t_is_zero}, 1D, {u1} / {weight})"
    return f"IF({lower_bound} * {total} < double('{_HOPELESS}'), {score}, NULL)"
