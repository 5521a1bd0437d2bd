"""Deduplication and duplicate detection for cards, links and postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, max_by, struct, to_date, when

from hirelake.functions.text import has_content, normalize_whitespace
from hirelake.functions.urls import canonical_link
from hirelake.operators.itemsets import aggregate_baskets, count_item_pairs
from hirelake.operators.latest import latest
from hirelake.operators.sizing import broadcast_if_small
from hirelake.operators.skew import lookup_join
from hirelake.pages.layouts import CARD_FIELDS
from hirelake.session import checkpoint_rows
from hirelake.vacancy import ARRIVAL_ORDER, FETCH_ORDER, SEEN_ORDER, VACANCY_KEY


def select_cards_with_links(cards: DataFrame, *columns: str) -> DataFrame:
    """Select the vacancy key, observation ``day`` and given columns from cards with a link."""
    return cards.filter("link IS NOT NULL").selectExpr(
        *VACANCY_KEY, "to_date(seen_at) AS day", *columns
    )


def deduplicate_daily_cards(cards: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest card for each vacancy and ``day``."""
    linked_cards = select_cards_with_links(cards, *columns, *SEEN_ORDER)
    return latest(linked_cards, [*VACANCY_KEY, "day"], SEEN_ORDER).drop(*SEEN_ORDER)


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Return the distinct cards per site and day, with their observation counts."""
    day = to_date("seen_at").alias("day")
    return cards.groupBy("source", day, "link", *CARD_FIELDS).agg(
        expr("count(DISTINCT card_id) AS sightings")
    )


def get_last_received_cards(cards: DataFrame) -> DataFrame:
    """Return the most recently received card for each vacancy."""
    linked_cards = cards.filter("link IS NOT NULL").selectExpr(
        *VACANCY_KEY, "card_id", *CARD_FIELDS, "seen_at", "received_at"
    )
    return latest(linked_cards, VACANCY_KEY, ARRIVAL_ORDER)


def find_link_variants(cards: DataFrame) -> DataFrame:
    """Find canonical links with multiple URL variants, and the most frequent variant of each."""
    return (
        cards.filter("link IS NOT NULL")
        .groupBy(*VACANCY_KEY)
        .agg(expr("count(DISTINCT card_id) AS cards"))
        .groupBy("source", canonical_link(col("link")).alias("canonical_link"))
        .agg(
            expr("min_by(link, struct(-cards, link)) AS main_link"),
            expr("count(*) AS variants"),
            expr("sum(cards) AS cards"),
        )
        .filter("variants > 1")
    )


def find_duplicate_postings(
    cards: DataFrame, details: DataFrame, sites: DataFrame
) -> DataFrame:
    """Find vacancies whose latest cards match on name, company and location, across all sites.

    A missing name falls back to the latest fetch that has one, and a missing company to the site
    default. Matching normalizes case and whitespace. Each vacancy gets the size of its duplicate
    group as ``postings``, and the group's first-seen vacancy as its main posting.
    """
    match_cols = ["name", "company", "location"]
    named_fetches = details.filter(has_content("name")).select(
        *VACANCY_KEY, *FETCH_ORDER, "name"
    )
    fallbacks = {
        "name": col("name"),
        "company": col("default_company"),
        "location": lit(""),
    }
    match_exprs = {
        name: when(has_content(f"card.{name}"), col(f"card.{name}")).otherwise(fallback)
        for name, fallback in fallbacks.items()
    }
    postings = checkpoint_rows(
        select_cards_with_links(cards, *match_cols, *SEEN_ORDER)
        .fillna("")
        .groupBy(*VACANCY_KEY)
        .agg(
            max_by(struct(*match_cols), struct(*SEEN_ORDER)).alias("card"),
            F.min("seen_at").alias("first_seen_at"),
        )
        .join(latest(named_fetches, VACANCY_KEY, FETCH_ORDER), VACANCY_KEY, "left")
        .join(broadcast_if_small(sites), "source", "left")
        .select(
            *VACANCY_KEY,
            "first_seen_at",
            *(normalize_whitespace(lower(match_exprs[c])).alias(c) for c in match_cols),
        )
        .filter("name != '' AND company != ''")
    )
    duplicate_groups = (
        postings.groupBy(*match_cols)
        .agg(
            expr("min(struct(first_seen_at, source, link)) AS main"),
            expr("count(*) AS postings"),
        )
        .filter("postings > 1")
    )
    return lookup_join(
        postings, duplicate_groups, match_cols, VACANCY_KEY, "inner"
    ).selectExpr(
        *VACANCY_KEY, "main.source AS main_source", "main.link AS main_link", "postings"
    )


def compute_term_overlap(cards: DataFrame) -> DataFrame:
    """Compute the shared link count and Jaccard index of overlapping search term pairs per site.

    Each link is reduced to its set of search terms, regardless of how often it was seen, and links
    with identical sets are aggregated before pairs are counted.
    """
    terms_per_link = (
        cards.filter("term IS NOT NULL AND link IS NOT NULL")
        .groupBy(*VACANCY_KEY)
        .agg(expr("sort_array(collect_set(term)) AS terms"))
    )
    return count_item_pairs(
        aggregate_baskets(terms_per_link, "source", "terms")
    ).selectExpr(
        "group AS source",
        "item_a AS term_a",
        "item_b AS term_b",
        "count_a AS links_a",
        "count_b AS links_b",
        "together AS shared",
        "together / (count_a + count_b - together) AS jaccard",
    )
