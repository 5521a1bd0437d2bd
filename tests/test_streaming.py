"""Test that streaming jobs produce the same tables regardless of batching and restarts."""

from functools import partial

import pytest

from hirelake.pages.queries import extraction_rejects
from hirelake.sources.table import Table
from hirelake.streaming.loading import (
    stream_current_state,
    stream_enrich_cards,
    stream_page_load,
)
from hirelake.streaming.presence import stream_close_on_silence
from hirelake.streaming.watching import (
    stream_error_alerts,
    stream_load_counts,
    stream_request_alerts,
    stream_stalled_runs,
)
from tests import plain_pages as plain
from tests.support import (
    append_input_file,
    collect_dicts,
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    select_keys,
    stopped_before_publishing,
)

NUM_BATCHES = 3


@pytest.fixture
def replay(spark, odd_dir, tmp_path, output_dir):
    """Replay shuffled rows in batches, interrupting the job once per batch after the first."""

    def run(job, stream_inputs, failing_tables):
        input_dir = tmp_path / "arrivals"
        append_input_file(
            input_dir, "user_requests", read_input_rows(odd_dir, "user_requests")
        )
        for name in stream_inputs:
            (input_dir / f"{name}.parquet").mkdir()
        run_job = partial(job, spark, str(input_dir), output_dir)
        assert run_job().isEmpty()
        for batch in range(NUM_BATCHES):
            for name in stream_inputs:
                append_input_file(
                    input_dir, name, read_input_rows(odd_dir, name)[batch::NUM_BATCHES]
                )
            if batch:
                with stopped_before_publishing(
                    failing_tables[batch % len(failing_tables)]
                ):
                    run_job()
            result_df = run_job()
        assert_same_rows(run_job(), result_df)
        return result_df

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "tables"),
    [
        (stream_current_state, ["raw_vacancies"], ["arrived_log", "current_live"]),
        (stream_enrich_cards, ["listing_cards", "detail_texts"], ["enriched_days"]),
        (stream_close_on_silence, ["listing_cards"], ["spells", "spells_seen"]),
        (stream_load_counts, ["listing_cards"], ["hourly_loads", "hourly_loads_seen"]),
        (stream_error_alerts, ["task_logs"], ["error_windows", "error_windows_seen"]),
        (stream_stalled_runs, ["task_logs"], ["collector_runs", "open_runs"]),
    ],
)
def test_result_is_independent_of_batching_and_restarts(
    replay, odd_dir, job, streamed, tables
):
    expected = run_sql_definition(odd_dir, job.__name__)
    assert expected
    assert_same_rows(replay(job, streamed, tables), expected)


def test_alerts_are_emitted_exactly_once(replay, odd_dir):
    alerts = collect_dicts(
        replay(stream_request_alerts, ["listing_cards"], ["request_alerts"])
    )

    keys = ["request_id", "source", "link"]
    expected = run_sql_definition(odd_dir, "stream_request_alerts")
    assert_same_rows(
        [select_keys(row, *keys) for row in alerts],
        [select_keys(row, *keys) for row in expected],
    )
    card_by_id = {
        card["card_id"]: card for card in read_input_rows(odd_dir, "listing_cards")
    }
    name_filters = {
        row["request_id"]: row["name_has"]
        for row in read_input_rows(odd_dir, "user_requests")
    }
    for alert in alerts:
        card = card_by_id[alert["card_id"]]
        assert card["link"] == alert["link"]
        assert name_filters[alert["request_id"]].lower() in card["name"].lower()


def _assert_one_card_per_vacancy_and_day(loaded_df, data_dir):
    fields = ["name", "location", "level", "company"]
    cards = {
        (
            card["source"],
            card["link"],
            card["day"],
            *(card[name] or "" for name in fields),
        )
        for card in plain.cards(data_dir)
    }
    rows = [tuple(row) for row in loaded_df.collect()]
    assert sorted(row[:3] for row in rows) == sorted({card[:3] for card in cards})
    assert set(rows) <= {(*card, "existing", 1, 1) for card in cards}


def test_pages_load_in_one_batch(spark, data_dir):
    _assert_one_card_per_vacancy_and_day(stream_page_load(spark, data_dir), data_dir)


def test_pages_load_exactly_once_across_batches_and_restarts(
    spark, replay, odd_dir, output_dir
):
    loaded_df = replay(stream_page_load, ["captures"], ["raw_live", "quarantine_live"])
    _assert_one_card_per_vacancy_and_day(loaded_df, odd_dir)

    listing_page_ids = {
        page["page_id"] for page in plain.read_distinct_pages(odd_dir, "listing")
    }
    rejects_df = extraction_rejects(spark, odd_dir)
    quarantined_df = (
        Table(spark, f"{output_dir}/quarantine_live").read().select(rejects_df.columns)
    )
    assert_same_rows(
        quarantined_df,
        [
            row
            for row in collect_dicts(rejects_df)
            if row["page_id"] in listing_page_ids
        ],
    )
