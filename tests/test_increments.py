"""Tests that incremental jobs write only the rows a batch changes, regardless of history size."""

import threading
import time
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hirelake.plans.core_history import core_history
from hirelake.plans.current_state import core_incremental_upsert
from hirelake.plans.warehouse import warehouse_refresh
from hirelake.sources.table import Table
from hirelake.streaming.loading import stream_current_state, stream_enrich_cards
from hirelake.streaming.presence import stream_close_on_silence
from hirelake.streaming.watching import stream_error_alerts, stream_stalled_runs
from tests.support import (
    append_input_file,
    assert_same_rows,
    card,
    run_sql_definition,
    make_fetch_row,
    make_log_row,
    collect_sorted_tuples,
    write_inputs,
)

LINKS = [sha256(bytes(number)).hexdigest() for number in range(2000)]
MORNING = datetime(2025, 1, 1, 8)
EVENING = datetime(2025, 1, 1, 20)


def _count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        warehouse_refresh,
        core_incremental_upsert,
        core_history,
        stream_current_state,
        stream_enrich_cards,
        stream_close_on_silence,
    ],
)
def test_small_batch_is_written_incrementally(spark, tmp_path, output_dir, job):
    data_dir = write_inputs(
        tmp_path,
        raw_vacancies=[make_log_row(n, link) for n, link in enumerate(LINKS)],
        listing_cards=[card(n, link, MORNING) for n, link in enumerate(LINKS)],
        detail_texts=[
            make_fetch_row(n, link, MORNING, description=link)
            for n, link in enumerate(LINKS)
        ],
    )
    job(spark, data_dir, output_dir)
    initial_row_count = _count_stored_rows(output_dir)
    append_input_file(
        data_dir,
        "raw_vacancies",
        [make_log_row(-1, LINKS[0], sign=-1), make_log_row(-2, LINKS[1], 2)],
    )
    append_input_file(
        data_dir, "listing_cards", [card(-1, LINKS[1], EVENING, name="new")]
    )
    append_input_file(
        data_dir,
        "detail_texts",
        [make_fetch_row(-1, LINKS[2], EVENING, description="new")],
    )
    result_df = job(spark, data_dir, output_dir)

    assert 0 < _count_stored_rows(output_dir) - initial_row_count < 30
    if job is warehouse_refresh:
        changed_df = result_df.filter("'new' IN (name, description)")
        assert collect_sorted_tuples(changed_df, "version", "link") == [
            (1, LINKS[2]),
            (2, LINKS[1]),
        ]
        assert result_df.count() == len(LINKS)
    elif job is core_incremental_upsert:
        changed_df = result_df.filter("action != 'unchanged'")
        assert collect_sorted_tuples(changed_df, "action", "link") == [
            ("deleted", LINKS[0]),
            ("updated", LINKS[1]),
        ]
    else:
        assert_same_rows(result_df, run_sql_definition(data_dir, job.__name__))


@pytest.mark.parametrize(
    ("job", "table", "alerts"),
    [
        (stream_error_alerts, "error_alerts", 4),
        (stream_stalled_runs, "stalled_runs", 1),
    ],
)
def test_streaming_query_publishes_alerts_while_running(
    spark, tmp_path, job, table, alerts
):
    log_lines = [
        (n, 1, "bank", "2025-01-01 08:00:00,000 - task - ERROR - timeout")
        for n in range(3)
    ]
    log_lines.append(
        (3, 2, "bank", "2025-01-01 12:00:00,000 - task - INFO - task started")
    )
    job_args = (
        spark,
        write_inputs(tmp_path, task_logs=log_lines),
        str(tmp_path / "output"),
        1,
    )
    job_thread = threading.Thread(target=job, args=job_args)
    job_thread.start()
    alerts_table = Table(spark, f"{tmp_path}/output/{table}")
    deadline = time.monotonic() + 120
    try:
        while job_thread.is_alive() and time.monotonic() < deadline:
            if any(query.lastProgress for query in spark.streams.active):
                break
            time.sleep(0.2)
        assert alerts_table.read().count() == alerts and job_thread.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
