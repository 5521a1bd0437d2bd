"""Test the pipeline from synthetic portal pages through the raw log, core and mart layers."""

from datetime import date, datetime

from hirelake.pages import parsing
from hirelake.pages.dom import Page
from hirelake.plans.page_warehouse import pages_to_warehouse
from hirelake.sources.table import Table
from hirelake.streaming.loading import stream_page_load
from tests.support import (
    append_input_file,
    stopped_before_publishing,
    collect_sorted_tuples,
    write_inputs,
)

BASE_URL = "https://jobs.example/"


def _make_page_capture(day, page_index, kind, url_path, html):
    return (
        day * 10 + page_index,
        BASE_URL + url_path,
        html,
        "portal",
        None,
        kind,
        datetime(2025, 1, day, 9),
    )


def _make_listing_page(day, links, page_index=0):
    cards = "".join(
        f'<div class="lc-jobs-vacancy-card"><a class="lc-jobs-vacancy-card__link" href="{link}">'
        '</a><p class="lc-styled-text">Поиск</p></div>'
        for link in links
    )
    return _make_page_capture(
        day,
        page_index,
        "listing",
        "",
        f'<div class="lc-jobs-vacancies-list">{cards}</div>',
    )


def _make_detail_page(day, link, tags):
    description_html = '<p class="lc-jobs-vacancy-mvp__description">Пишем сервисы</p>'
    return _make_page_capture(
        day,
        1,
        "detail",
        link,
        f'{description_html}<p class="lc-jobs-tags-block">{tags}</p>',
    )


def test_incremental_refresh_tracks_update_closure_and_reopening(
    spark, tmp_path, output_dir
):
    def read_table(name):
        return Table(spark, f"{output_dir}/from_pages/{name}").read()

    def refresh(*pages):
        append_input_file(data_dir, "captures", pages)
        core_df = pages_to_warehouse(spark, data_dir, output_dir)
        return [
            row[1:]
            for row in collect_sorted_tuples(
                core_df, "link", "version", "date_closed", "stack"
            )
        ]

    lexicon = [(1, "stack", "sql", "SQL", 1), (2, "stack", "go", "Go", 1)]
    data_dir = write_inputs(tmp_path, lexicon=lexicon)
    error_page = _make_page_capture(4, 0, "listing", "", "<p>502</p>")
    first_run_rows = refresh(
        _make_listing_page(1, "ab"), _make_detail_page(1, "a", "SQL"), error_page
    )
    assert first_run_rows == [(1, None, ["SQL"]), (1, None, [])]

    with stopped_before_publishing("parsed_files"):
        refresh(_make_listing_page(2, "a"), _make_detail_page(2, "a", "Go"), error_page)
    assert refresh() == [(2, None, ["Go"]), (2, date(2025, 1, 2), [])]
    assert collect_sorted_tuples(
        read_table("standard_marts").filter("mart = 'status'"), "vacancies"
    ) == [(1,), (1,)]

    assert refresh(_make_listing_page(3, "ab")) == [(2, None, ["Go"]), (3, None, [])]
    pages_to_warehouse(spark, data_dir, output_dir)
    assert read_table("raw_log").count() == 8
    assert collect_sorted_tuples(read_table("quarantine"), "page_id", "reason") == [
        (40, "no_container")
    ]


def test_late_arriving_pages_correct_log(spark, tmp_path, output_dir):
    pages = [
        _make_listing_page(1, "ab"),
        _make_listing_page(2, "a"),
        _make_listing_page(3, "ab"),
    ]
    data_dir = write_inputs(
        tmp_path, captures=pages, lexicon=[(1, "stack", "go", "Go", 1)]
    )
    pages_to_warehouse(spark, data_dir, output_dir)
    append_input_file(
        data_dir,
        "captures",
        [_make_listing_page(2, "bc", 5), _make_detail_page(2, "a", "Go")],
    )
    core_df = pages_to_warehouse(spark, data_dir, output_dir)
    actual_rows = [
        row[1:]
        for row in collect_sorted_tuples(
            core_df, "link", "version", "date_closed", "stack"
        )
    ]
    assert actual_rows == [(2, None, ["Go"]), (1, None, []), (2, date(2025, 1, 3), [])]


def test_page_is_quarantined_when_parser_raises(
    spark, tmp_path, output_dir, monkeypatch
):
    def parse_or_raise(html):
        if "poison" in html:
            raise RecursionError
        return Page(html)

    monkeypatch.setattr(parsing, "Page", parse_or_raise)
    monkeypatch.setattr(parse_or_raise, "__module__", "__main__")
    data_dir = write_inputs(
        tmp_path,
        captures=[_make_listing_page(1, "a"), _make_listing_page(1, ["poison"], 5)],
    )
    assert collect_sorted_tuples(
        stream_page_load(spark, data_dir, output_dir), "link"
    ) == [(f"{BASE_URL}a",)]
    assert collect_sorted_tuples(
        Table(spark, f"{output_dir}/quarantine_live").read(), "page_id"
    ) == [(15,)]


def test_decodes_character_references_of_any_length():
    assert Page(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;</p>").text(1) == "� A"
