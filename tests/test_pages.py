"""Test page extraction against a reference implementation built on the standard library."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hirelake.pages import queries
from hirelake.pages.dom import Selector, Page, Path
from hirelake.pages.layouts import LAYOUTS
from hirelake.pages.parsing import parse_pages
from hirelake.sources.table import Table
from tests import plain_pages as plain
from tests.support import assert_same_rows, create_df, select_keys

# Synthetic HTML fragments that can be concatenated in any order.
HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<P class='a b'>",
        "</p>",
        '<a title="x > y" HREF=/z>',
        "</A >",
    ),
    *(
        "<li>",
        "</ul>",
        "<ul>",
        "<br>",
        "<span/>",
        "<img src=a>",
        "</i>",
        '<a href="" href="b">',
    ),
    *(
        "<!-- <a> -->",
        "<script>'<div>'</script>",
        "text",
        " \n",
        "&nbsp;",
        "&amp;lt;",
        "1 < 2",
    ),
]


@hypothesis_settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_parser_matches_stdlib_on_arbitrary_markup(html):
    page = Page(html)
    expected = [
        (
            element.tag,
            element.get("href"),
            plain.text(element),
            plain.extract_block_text(element),
        )
        for element in plain.parse_html(html).findall(".//*")
        if element.tag not in ("_text", "script")
    ]
    assert expected == [
        (
            page.tags[node],
            page.attribute(node, "href"),
            page.text(node),
            page.lines(node),
        )
        for node in page.descendants(0)
    ]


@pytest.mark.parametrize("tail", ['<a href="cut', "<!-- cut", "<script>cut", "<a b='>"])
def test_truncated_markup_is_excluded_from_text(tail):
    assert Page(f"<p>kept{tail}").text(0) == "kept"


def test_entity_like_query_parameter_is_preserved():
    assert Page('<a href="?a=1&copy=2&amp;b">').attribute(1, "href") == "?a=1&copy=2&b"


def test_deep_nesting_does_not_hit_recursion_limit():
    page = Page("<div>" * 50_000 + "</p>" * 50_000 + "<b class=deep>found")
    assert page.text(next(Selector(css_class="deep").find(page, 0))) == "found"
    assert page.lines(next(Path("/div/div[1]").find(page, 0))) == "found"


@pytest.mark.parametrize("source", plain.SITES)
def test_listing_cards(spark, data_dir, source):
    columns = [
        "page_id",
        "position",
        "term",
        "captured_at",
        "link",
        *LAYOUTS[source].card_fields,
    ]
    expected = [
        select_keys(card, *columns)
        for card in plain.cards(data_dir)
        if card["source"] == source
    ]
    assert_same_rows(
        getattr(queries, f"{source}_listing_cards")(spark, data_dir), expected
    )


def test_parses_page_truncated_mid_character(spark):
    # Synthetic input: the text ends after the first byte of a two-byte Cyrillic character.
    captures = create_df(
        spark, [{"source": "social", "kind": "detail"}], "captures"
    ).withColumn("html", lit("<p class=section>да".encode()[:-1]).cast("string"))
    assert parse_pages(captures).first().description == "д\N{REPLACEMENT CHARACTER}"


def test_detail_page_fields(spark, data_dir):
    assert_same_rows(
        queries.detail_page_fields(spark, data_dir), plain.details(data_dir)
    )


def test_page_links(spark, data_dir):
    expected = [
        {
            "page_id": page["page_id"],
            "position": position,
            "href": anchor.get("href"),
            "target": plain.urljoin(page["url"], anchor.get("href")),
            "anchor": plain.text(anchor),
        }
        for page in plain.read_distinct_pages(data_dir)
        for position, anchor in enumerate(
            plain.parse_html(page["html"]).findall(".//a[@href]")
        )
    ]
    assert_same_rows(queries.page_links(spark, data_dir), expected)


def _get_rejection_reasons(page):
    if page["source"] not in plain.SITES or page["kind"] not in ("listing", "detail"):
        return {}
    if not page["html"]:
        return {-1: "no_html"}
    if page["kind"] == "detail":
        return (
            {-1: "no_description"} if plain.detail(page)["description"] is None else {}
        )
    cards = plain.parse_listing_cards(page)
    if cards is None:
        return {-1: "no_container"}
    return {
        position: card for position, card in enumerate(cards) if isinstance(card, str)
    }


def test_extraction_rejects(spark, data_dir, output_dir):
    expected = [
        {
            **select_keys(page, "page_id", "source", "url"),
            "position": position,
            "reason": reason,
        }
        for page in plain.read_distinct_pages(data_dir)
        for position, reason in _get_rejection_reasons(page).items()
    ]
    assert_same_rows(queries.extraction_rejects(spark, data_dir, output_dir), expected)
    assert_same_rows(Table(spark, f"{output_dir}/quarantine_pages").read(), expected)


def test_cards_per_search(spark, data_dir):
    pages_by_search = defaultdict(list)
    for page in plain.read_distinct_pages(data_dir, "listing"):
        search_key = page["source"], page["term"] or "", page["captured_at"].date()
        pages_by_search[search_key].append(plain.parse_listing_cards(page) or [])
    expected = []
    for (source, term, day), pages in pages_by_search.items():
        links = [
            card["link"] for cards in pages for card in cards if isinstance(card, dict)
        ]
        counts = {"pages": len(pages), "cards_found": sum(map(len, pages))}
        counts |= {"cards_accepted": len(links), "links": len(set(links))}
        expected.append({"source": source, "term": term, "day": day, **counts})
    assert_same_rows(queries.cards_per_search(spark, data_dir), expected)


def test_layout_drift(spark, data_dir):
    valid_details = [
        row for row in plain.details(data_dir) if row["description"] is not None
    ]
    extracted_page_ids = {
        row["page_id"] for row in plain.cards(data_dir) + valid_details
    }
    daily_success_flags = defaultdict(list)
    for page in plain.read_distinct_pages(data_dir):
        if page["html"]:
            key = page["source"], page["kind"], page["captured_at"].date()
            daily_success_flags[key].append(page["page_id"] in extracted_page_ids)
    expected, history = [], defaultdict(list)
    for (source, kind, day), flags in sorted(daily_success_flags.items()):
        prior_flags = history[source, kind]
        rate = sum(flags) / len(flags)
        baseline = sum(prior_flags) / len(prior_flags) if prior_flags else None
        row = {
            "source": source,
            "kind": kind,
            "day": day,
            "rate": rate,
            "baseline": baseline,
        }
        row |= {
            "pages": len(flags),
            "productive": sum(flags),
            "drift": rate < (baseline or 0) / 2,
        }
        expected.append(row)
        prior_flags.extend(flags)
    assert_same_rows(queries.layout_drift(spark, data_dir), expected)
