"""Check that malformed logs produce the same results regardless of key skew."""

from datetime import date

import pytest

from hirelake.history.periods import build_core_periods
from hirelake.history.versions import current_rows
from hirelake.operators.lexicon import Lexicon
from hirelake.plans.mart_layer import user_requested_marts
from tests.support import (
    assert_same_rows,
    create_df,
    make_log_row,
    collect_sorted_tuples,
    write_inputs,
)

LEXICON = [(1, "stack", "sql", "SQL", 1), (2, "level", "lead", "senior", 1)]
LARGE_VERSION = 2**40


def _make_date(day):
    return date(2024, 1, day)


def _make_row(row_id, link, version, sign=1, **overrides):
    return make_log_row(
        row_id, link, version, sign, date_of_download=_make_date(row_id), **overrides
    )


# Synthetic edge cases: null keys and texts, duplicate IDs, unmatched cancels and large version gaps.
EDGE_CASE_ROWS = [
    _make_row(1, "a", -LARGE_VERSION, name="QA"),
    _make_row(2, "a", 1, name=" QA", description=None),
    _make_row(3, "a", 2, name="overruled"),
    _make_row(4, "a", 2, name="Lead", description="SQL"),
    _make_row(5, "a", 2, -1, name="only in a cancel"),
    _make_row(6, "a", 3, -1, name="never stated"),
    *[_make_row(7, "a", LARGE_VERSION, name=None)] * 2,
    _make_row(8, "a", LARGE_VERSION, -1),
    _make_row(9, "a", 2 * LARGE_VERSION, name="withdrawn"),
    _make_row(10, "a", 2 * LARGE_VERSION, -1),
    _make_row(11, "a", None, name="no version"),
    _make_row(12, "a", 3 * LARGE_VERSION, None, name="no sign"),
    _make_row(13, "gone", 1),
    _make_row(14, "gone", 1, -1),
    _make_row(15, None, 1, name="no link", description="SQL"),
    _make_row(16, "a", 1, name="no source", source=None),
]


@pytest.fixture(params=["other", "a", "gone", None])
def odd_log(request):
    """Return the edge cases, 2000 cancelled vacancies and hot-key rows whose signs sum to zero."""
    cancelled_rows = [
        make_log_row(100 + n, str(n // 2), sign=(-1) ** n) for n in range(4000)
    ]
    hot_key_rows = [
        make_log_row(5000 + n, request.param, 2 * LARGE_VERSION, (-1) ** n)
        for n in range(2000)
    ]
    return [*cancelled_rows, *EDGE_CASE_ROWS, *hot_key_rows]


def test_core_periods_handle_edge_case_rows(spark, odd_log):
    lexicon = Lexicon(create_df(spark, LEXICON, "lexicon"))
    periods_df = build_core_periods(create_df(spark, odd_log, "raw_vacancies"), lexicon)
    assert collect_sorted_tuples(
        periods_df, "link", "period", "version", "valid_to", "name", "level", "stack"
    ) == [
        ("a", 1, -LARGE_VERSION, _make_date(4), "QA", "unknown", []),
        ("a", 2, 2, _make_date(7), "Lead", "senior", ["SQL"]),
        ("a", 3, LARGE_VERSION, None, None, "unknown", []),
    ]


def test_empty_log_has_no_periods(spark):
    lexicon = Lexicon(create_df(spark, LEXICON, "lexicon"))
    assert build_core_periods(create_df(spark, [], "raw_vacancies"), lexicon).isEmpty()


def test_gather_option_does_not_change_current_rows(spark, odd_log):
    log_df = create_df(spark, odd_log, "raw_vacancies")
    current_df = current_rows(log_df, gather=True)
    assert collect_sorted_tuples(current_df, "source", "link", "version", "name") == [
        ("bank", "a", LARGE_VERSION, None),
        ("bank", None, 1, "no link"),
        (None, "a", 1, "no source"),
    ]
    assert current_df.schema == current_rows(log_df).schema
    assert_same_rows(current_df, current_rows(log_df))


def test_gather_option_returns_no_rows_for_empty_log(spark):
    assert current_rows(create_df(spark, [], "raw_vacancies"), gather=True).isEmpty()


def test_requested_marts_handle_edge_case_rows(spark, odd_log, tmp_path):
    stack_request = {"request_id": 2, "stack": [None, "SQL"], "wanted": []}
    requests = [{"request_id": 1}, stack_request, stack_request]
    data_dir = write_inputs(
        tmp_path, raw_vacancies=odd_log, user_requests=requests, lexicon=LEXICON
    )
    marts_df = user_requested_marts(spark, data_dir)
    assert collect_sorted_tuples(marts_df, "request_id", "source", "link", "name") == [
        (1, "bank", "a", None),
        (1, "bank", None, "no link"),
        (1, None, "a", "no source"),
        *[(2, "bank", None, None)] * 2,
    ]
