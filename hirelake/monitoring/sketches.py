"""Card statistics computed from fixed-size sketches, without shuffling the cards."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, lower, xxhash64

from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.expressions import evaluate_once
from hirelake.functions.text import normalize_whitespace

# 2 ** 14 registers take 16 KiB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# This many counters bound the error in a title's count to 0.02% of all rows with a title.
MAX_TRACKED_TITLES = 10_000


def build_daily_link_sketches(cards: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the links per source and day."""
    sketch = hll_sketch_agg(xxhash64("link"), HLL_LG_CONFIG_K).alias("sketch")
    return select_cards_with_links(cards).groupBy("source", "day").agg(sketch)


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct links per source by merging daily sketches."""
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'WEEK'), 'all', NULL) AS (period, start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("source", "period", "start")
        .agg(expr("min(day) AS first_day"), expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr(
            "source",
            "period",
            "coalesce(start, first_day) AS period_start",
            # Force a merge: only a merged sketch gives an estimate independent of row order.
            "hll_sketch_estimate(hll_union(sketch, sketch)) AS links",
        )
    )


def find_frequent_titles(cards: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return exact counts of titles that appear in at least ``min_share`` of rows with a title.

    The first pass finds candidates with a fixed-size top-k sketch; the second counts them exactly.
    """
    title = evaluate_once(normalize_whitespace(lower("name"))).alias("title")
    titles = cards.select(title).filter("title != ''")
    estimates, total = titles.selectExpr(
        f"approx_top_k(title, {ceil(2 / min_share)}, {MAX_TRACKED_TITLES})", "count(*)"
    ).first()
    candidates = [
        title
        for title, approx_count in estimates
        if approx_count >= total * min_share / 2
    ]
    return (
        titles.filter(col("title").isin(candidates))
        .groupBy("title")
        .agg(expr("count(*) AS cards"))
        .filter(col("cards") >= total * min_share)
    )
