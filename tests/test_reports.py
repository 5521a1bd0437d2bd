"""Test reports on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from pathlib import Path

from hirelake.cards.queries import duplicate_postings, settle_posting_dates
from hirelake.collection.queries import read_search_terms, read_site_config
from hirelake.history.queries import version_log_replay
from hirelake.marts.queries import company_location_rollup, salary_by_level, skill_gaps
from hirelake.monitoring.queries import description_coverage, parse_task_logs
from hirelake.sources.table import Table
from hirelake.texts.queries import stack_dictionary_quality
from tests.support import (
    card,
    make_fetch_row,
    make_log_row,
    collect_sorted_tuples,
    write_inputs,
)

NOON = datetime(2025, 1, 10, 12)
STACK_LEXICON = [
    (index, "stack", name, name, 1) for index, name in enumerate(["Go", "Java", "SQL"])
]


def test_skill_gaps_count_single_skill_stacks_for_every_request(spark, tmp_path):
    names = ["Go", "Go", "SQL", "Go, SQL", "Go, Java, SQL", "Manager"]
    log_rows = [
        make_log_row(index, str(index), name=name) for index, name in enumerate(names)
    ]
    requests = [
        {"request_id": 1, "profile": {"skills": ["SQL", "SQL"]}},
        {"request_id": 2},
    ]
    data_dir = write_inputs(
        tmp_path, raw_vacancies=log_rows, lexicon=STACK_LEXICON, user_requests=requests
    )
    assert collect_sorted_tuples(skill_gaps(spark, data_dir)) == [
        (1, "Go", 3),
        (2, "Go", 2),
        (2, "SQL", 1),
    ]


def test_matches_duplicates_across_sites_when_cards_lack_name_or_company(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        listing_cards=[
            card(1, "p", datetime(2025, 1, 9), source="portal", company="ЛЮТИК"),
            card(2, "f", NOON, source="fintech", name="Data  engineer"),
            card(3, "other", NOON, source="fintech", name="Tester"),
        ],
        detail_texts=[
            make_fetch_row(1, "p", NOON, source="portal", name="Data Engineer")
        ],
        sites=[("fintech", "https://jobs.example/", "Лютик")],
    )
    expected = [("fintech", "f", "portal", "p", 2), ("portal", "p", "portal", "p", 2)]
    assert collect_sorted_tuples(duplicate_postings(spark, data_dir)) == expected


def test_resolves_posting_dates_from_listing_and_extra_cards(spark, tmp_path):
    def make_cards(link, *date_texts):
        return [
            card(i, link, NOON, date_text=text) for i, text in enumerate(date_texts)
        ]

    listing_cards = make_cards(
        "a", "позавчера", "8 янв.", "30 декабря", None
    ) + make_cards(None, "вчера")
    extra_cards = make_cards(
        "a", "hace treinta y siete horas", "Donnerstag", "dans deux jours"
    )
    extra_cards += make_cards("b", "полный день", "31.02.2024")
    data_dir = write_inputs(
        tmp_path, listing_cards=listing_cards * 2, extra_cards=extra_cards
    )
    assert collect_sorted_tuples(settle_posting_dates(spark, data_dir)) == [
        ("bank", "a", date(2025, 1, 8), date(2025, 1, 9), 6, 4, 3),
        ("bank", "b", None, None, 2, 0, 0),
    ]


def test_previously_logged_vacancies_are_not_counted_as_new(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        listing_cards=[
            card(card_id, link, NOON) for card_id, link in enumerate(["old", "a", "b"])
        ],
        raw_vacancies=[
            make_log_row(1, "old"),
            make_log_row(2, "a", date_of_download=NOON.date()),
        ],
        detail_texts=[
            make_fetch_row(1, "a", datetime(2025, 1, 10, 15), description="text")
        ],
    )
    assert collect_sorted_tuples(description_coverage(spark, data_dir)) == [
        ("bank", NOON.date(), 2, 1, 1, 3.0)
    ]


def test_dictionary_is_evaluated_on_labelled_texts_only(spark, tmp_path):
    texts = ["SQL, go on", "SQL", "джава", "SQL"]
    labels = [["SQL"], ["SQL", "Go"], ["Java"], None]
    data_dir = write_inputs(
        tmp_path,
        detail_texts=[
            make_fetch_row(i, "a", NOON, description=text)
            for i, text in enumerate(texts)
        ],
        annotations=[{"fetch_id": i, "stack": stack} for i, stack in enumerate(labels)],
        lexicon=STACK_LEXICON,
    )
    assert collect_sorted_tuples(stack_dictionary_quality(spark, data_dir)) == [
        ("Go", 0, 1, 1, 0.0, 0.0),
        ("Java", 0, 0, 1, None, 0.0),
        ("SQL", 2, 0, 0, 1.0, 1.0),
    ]


def test_returns_grand_totals_for_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(company_location_rollup(spark, empty_dir)) == [
        (0, "all", "all", "all", 0, 0)
    ]
    assert collect_sorted_tuples(salary_by_level(spark, empty_dir)) == [
        ("all", "all", 0, 0, *[None] * 4)
    ]


def test_config_parsing_handles_malformed_professions_and_quoted_newlines(
    spark, tmp_path
):
    variables = (
        '{"base_bank": "b", "professions": [{"fullName": "a"}, "x", {"fullName": "b"}]}'
    )
    files = [("v.json", variables), ("t.csv", '"a\r"\r\n"b\r\nc"\nd"e\r\n')]
    data_dir = write_inputs(tmp_path, config_files=files, sites=[("bank", "b", None)])
    assert collect_sorted_tuples(
        read_site_config(spark, data_dir), "terms", "status"
    ) == [(["a", "b"], "ok")]
    terms = collect_sorted_tuples(read_search_terms(spark, data_dir), "full_name")
    assert terms == [("a\r",), ("b\r\nc",), ('d"e',)]


def test_quarantines_lines_before_first_log_entry_of_run(spark, tmp_path, output_dir):
    lines = ["cut off", "2025-01-10 12:00:00,000 - task - INFO - task started", "trace"]
    rows = [(line_id, 1, "bank", line) for line_id, line in enumerate(lines)]
    data_dir = write_inputs(
        tmp_path, task_logs=[*rows, *rows, (9, 2, "bank", "headless")]
    )
    assert collect_sorted_tuples(
        parse_task_logs(spark, data_dir, output_dir), "extra"
    ) == [("trace",)]
    quarantined_df = Table(spark, f"{output_dir}/quarantine_lines").read()
    assert collect_sorted_tuples(quarantined_df, "line_id", "line") == [
        (0, "cut off"),
        (9, "headless"),
    ]


def test_replay_writes_cancel_row_to_month_partition_of_original_row(
    spark, tmp_path, output_dir
):
    cards = [
        card(1, "a", datetime(2024, 12, 31), name="x"),
        card(2, "a", NOON, name="y"),
    ]
    version_log_replay(spark, write_inputs(tmp_path, listing_cards=cards), output_dir)
    partition_dirs = Table(spark, f"{output_dir}/replayed_log").current_folders()
    actual = {
        Path(d).name: collect_sorted_tuples(spark.read.parquet(d), "version", "sign")
        for d in partition_dirs
    }
    assert actual == {"ym=202412": [(1, -1), (1, 1)], "ym=202501": [(2, 1)]}
