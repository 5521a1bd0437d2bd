"""Test that jobs that write tables are restartable, idempotent and can run incrementally."""

from datetime import date

import pytest

from hirelake.history.versions import current_rows
from hirelake.monitoring.queries import load_monitoring
from hirelake.plans import core_layer
from hirelake.plans.current_state import core_incremental_upsert
from hirelake.plans.daily_load import daily_raw_append
from hirelake.plans.mart_layer import standard_marts, user_requested_marts
from hirelake.plans.snapshot_merge import snapshot_merge
from hirelake.sources.inputs import read_input
from hirelake.sources.table import Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    append_input_file,
    collect_dicts,
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    stopped_before_publishing,
    write_inputs,
)


@pytest.fixture(scope="module")
def days(odd_dir):
    return sorted(
        {card["seen_at"].date() for card in read_input_rows(odd_dir, "listing_cards")}
    )


@pytest.fixture(scope="module")
def other_dir(tmp_path_factory):
    """Write an alternative dataset with the same days, sites and requests as ``odd_dir``."""
    return write_inputs(
        tmp_path_factory.mktemp("other"), **generate_edge_case_tables(seed=2)
    )


def test_daily_load_result_is_independent_of_batching(
    spark, odd_dir, other_dir, output_dir, days
):
    daily_raw_append(spark, other_dir, output_dir, days[:3])
    daily_raw_append(spark, odd_dir, output_dir, days[1::2])
    with stopped_before_publishing("raw_daily"):
        daily_raw_append(spark, odd_dir, output_dir, days[::2])
    loaded_df = daily_raw_append(spark, odd_dir, output_dir, days[::2])

    assert_same_rows(loaded_df, run_sql_definition(odd_dir, "daily_raw_append"))
    null_link_cards = [
        card
        for card in read_input_rows(odd_dir, "listing_cards")
        if card["link"] is None
    ]
    quarantined_df = Table(spark, f"{output_dir}/quarantine_cards").read()
    assert_same_rows(quarantined_df.select(*null_link_cards[0]), null_link_cards)


def test_metrics_rerun_overwrites_only_selected_days(
    spark, odd_dir, other_dir, output_dir, days
):
    load_monitoring(spark, other_dir, output_dir)
    metrics_df = load_monitoring(spark, odd_dir, output_dir, days[2:4])

    initial_rows = run_sql_definition(other_dir, "load_monitoring")
    unchanged_rows = [row for row in initial_rows if row["day"] not in days[2:4]]
    new_rows = [
        row
        for row in run_sql_definition(odd_dir, "load_monitoring")
        if row["day"] in days[2:4]
    ]
    assert_same_rows(metrics_df, unchanged_rows + new_rows)


def test_incremental_upsert_handles_out_of_order_data(
    spark, odd_dir, tmp_path, output_dir
):
    log_rows = read_input_rows(odd_dir, "raw_vacancies")
    data_dir = write_inputs(tmp_path)
    table = Table(spark, f"{output_dir}/current_state")
    for batch, failing_table in enumerate(
        ["current_state", "current_state_files", "current_state"]
    ):
        append_input_file(data_dir, "raw_vacancies", log_rows[batch::3])
        with stopped_before_publishing(failing_table):
            core_incremental_upsert(spark, data_dir, output_dir)
        core_incremental_upsert(spark, data_dir, output_dir)
        input_df = read_input(spark, data_dir, "raw_vacancies")
        assert_same_rows(table.read().drop("ym"), current_rows(input_df))


def test_incremental_upsert_is_idempotent(spark, odd_dir, output_dir):
    core_incremental_upsert(spark, odd_dir, output_dir)
    rerun_df = core_incremental_upsert(spark, odd_dir, output_dir)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}


def test_joining_dimensions_reconstructs_core_rows(spark, data_dir, output_dir):
    usage = collect_dicts(core_layer.core_dimensions(spark, data_dir, output_dir))
    members, vacancies, bridge_rows = (
        collect_dicts(Table(spark, f"{output_dir}/{name}").read())
        for name in ("dimension_members", "vacancies", "vacancy_technologies")
    )
    value_by_id = {
        (member["dimension"], member["member_id"]): member["value"]
        for member in members
    }
    vacancy_by_key = {(row["source"], row["link"]): row for row in vacancies}
    for row in vacancies:
        row |= {
            name: value_by_id.get((name, row.pop(f"{name}_id")))
            for name in core_layer.DIMENSIONS
        }
        row["stack"] = []
    for row in sorted(
        bridge_rows, key=lambda row: value_by_id["technology", row["technology_id"]]
    ):
        technology = value_by_id["technology", row["technology_id"]]
        vacancy_by_key[row["source"], row["link"]]["stack"].append(technology)

    core_rows = run_sql_definition(data_dir, "raw_to_core")
    assert_same_rows(vacancies, core_rows)
    assert len(usage) == len(members)
    for member in usage:
        name = member["dimension"]
        values_per_row = (
            row["stack"] if name == "technology" else [row[name]] for row in core_rows
        )
        assert member["vacancies"] == sum(
            member["value"] in values for values in values_per_row
        )


def test_later_loads_preserve_dimension_members_and_ids(
    spark, tiny_dir, odd_dir, output_dir
):
    members = Table(spark, f"{output_dir}/dimension_members")
    core_layer.core_dimensions(spark, tiny_dir, output_dir)
    initial_df = members.read()
    core_layer.core_dimensions(spark, odd_dir, output_dir)

    assert initial_df.exceptAll(members.read()).isEmpty()
    assert members.read().count() == members.read().drop("member_id").distinct().count()
    assert members.read().count() > initial_df.count()


def test_rebuilding_one_request_leaves_others_unchanged(
    spark, odd_dir, other_dir, output_dir
):
    old_rows, new_rows = (
        run_sql_definition(path, "user_requested_marts")
        for path in (other_dir, odd_dir)
    )
    request_id = min(
        {row["request_id"] for row in old_rows}
        & {row["request_id"] for row in new_rows}
    )
    user_requested_marts(spark, other_dir, output_dir)
    rebuilt_rows = collect_dicts(
        user_requested_marts(spark, odd_dir, output_dir, request_id)
    )

    assert_same_rows(
        rebuilt_rows, [row for row in new_rows if row["request_id"] == request_id]
    )
    unchanged_rows = [row for row in old_rows if row["request_id"] != request_id]
    assert_same_rows(
        Table(spark, f"{output_dir}/user_marts").read(), unchanged_rows + rebuilt_rows
    )
