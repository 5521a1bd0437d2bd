"""Test that approximate aggregations stay within their error bounds."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

from hirelake.marts.queries import approx_salary_quantiles
from hirelake.monitoring import sketches
from hirelake.monitoring.queries import approx_distinct_links, approx_frequent_titles
from tests.support import assert_same_rows, run_sql_definition, read_input_rows


def test_distinct_links(spark, data_dir):
    links, first_day = defaultdict(set), {}
    for card in sorted(
        read_input_rows(data_dir, "listing_cards"), key=lambda card: card["seen_at"]
    ):
        if card["link"] is not None:
            source = card["source"]
            day = card["seen_at"].date()
            period_starts = (
                day,
                day - timedelta(day.weekday()),
                first_day.setdefault(source, day),
            )
            for period, start in zip(("day", "week", "all"), period_starts):
                links[source, period, start].add(card["link"])

    rows = approx_distinct_links(spark, data_dir).collect()
    estimates = {tuple(row[:3]): row.links for row in rows}
    assert estimates.keys() == links.keys()
    for period, estimate in estimates.items():
        assert abs(estimate - len(links[period])) <= max(2, 0.05 * len(links[period]))


def test_incremental_sketches_match_full_run(spark, tiny_dir, output_dir):
    days = sorted(
        {card["seen_at"].date() for card in read_input_rows(tiny_dir, "listing_cards")}
    )
    approx_distinct_links(spark, tiny_dir, output_dir, days[:20])
    incremental_df = approx_distinct_links(spark, tiny_dir, output_dir, days[18:])
    assert_same_rows(incremental_df, approx_distinct_links(spark, tiny_dir))


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    def estimate_links(ids_df):
        cards_df = ids_df.selectExpr(
            "'a' AS source", "string(id) AS link", "DATE '2024-1-3' AS seen_at"
        )
        return sketches.estimate_distinct_links(
            sketches.build_daily_link_sketches(cards_df)
        )

    baseline_df = estimate_links(spark.range(300_000, numPartitions=1))
    assert_same_rows(
        baseline_df,
        estimate_links(spark.range(299_999, -1, -1, 5).union(spark.range(9_000))),
    )
    assert all(
        abs(row.links - 300_000) < 0.03 * 300_000 for row in baseline_df.collect()
    )


def test_salary_quantiles(spark, data_dir):
    salaries = defaultdict(list)
    for row in run_sql_definition(data_dir, "current_rows"):
        if (row["salary"] or 0) > 0 and row["date_created"] != date(1970, 1, 1):
            salaries[row["source"], row["date_created"].replace(day=1)].append(
                row["salary"]
            )

    rows = approx_salary_quantiles(spark, data_dir).collect()
    expected = [
        (*group, percentile)
        for group in salaries
        for percentile in (10, 25, 50, 75, 90)
    ]
    assert sorted(tuple(row[:3]) for row in rows) == sorted(expected)
    for row in rows:
        sorted_salaries = sorted(salaries[row.source, row.month])
        ranks = [
            rank
            for rank, salary in enumerate(sorted_salaries, start=1)
            if salary == row.salary
        ]
        rank_error = min(
            abs(rank - len(sorted_salaries) * row.percentile / 100) for rank in ranks
        )
        assert (
            row.vacancies == len(sorted_salaries)
            and rank_error <= 0.01 * len(sorted_salaries) + 1
        )


def test_frequent_titles(spark, data_dir):
    names = (card["name"] or "" for card in read_input_rows(data_dir, "listing_cards"))
    title_counts = Counter(
        filter(None, (re.sub(r"\s+", " ", name.lower()).strip() for name in names))
    )
    expected = [
        {"title": title, "cards": count}
        for title, count in title_counts.items()
        if count >= 0.004 * title_counts.total()
    ]
    assert_same_rows(approx_frequent_titles(spark, data_dir), expected)


def test_finds_frequent_title_among_many_unique_titles(spark):
    cards_df = spark.range(200_000).selectExpr(
        "IF(id < 1000, 'Pinned', string(id)) AS name"
    )
    assert_same_rows(
        sketches.find_frequent_titles(cards_df), [{"title": "pinned", "cards": 1000}]
    )
