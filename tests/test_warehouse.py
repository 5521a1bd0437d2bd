"""Test the warehouse refresh across three nightly runs for one synthetic site."""

import re
from datetime import date, datetime
from hirelake.plans.warehouse import warehouse_refresh
from hirelake.sources.table import Table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    collect_sorted_tuples,
    write_inputs,
)


def _make_snapshot(day, **name_by_link):
    return [
        {"card_id": day * 10 + index, "source": "portal", "link": link, "name": name}
        | {"seen_at": datetime(2025, 1, day, 9)}
        for index, (link, name) in enumerate(name_by_link.items())
    ]


def _summarize_by_link(core_df):
    return {row.link: (row.status, row.version, row.level) for row in core_df.collect()}


def test_refresh_without_new_data_matches_standalone_jobs(
    spark, odd_dir, tmp_path, output_dir
):
    # Replace ruble markers with "$", since dollar amounts are not used to fill missing salaries.
    log_rows = [
        row | {"description": re.sub("(?i)₽|руб", "$", row["description"])}
        for row in read_input_rows(odd_dir, "raw_vacancies")
    ]
    unchanged_inputs = {
        name: read_input_rows(odd_dir, name)
        for name in ("lexicon", "companies", "user_requests")
    }
    data_dir = write_inputs(tmp_path, raw_vacancies=log_rows, **unchanged_inputs)
    warehouse_refresh(spark, data_dir, output_dir)

    for table_name, query_name in {
        "core": "raw_to_core",
        "standard_marts": "standard_marts",
        "industry_share": "industry_share",
        "top_stack": "top_stack_per_direction",
        "salary_by_level": "salary_by_level",
        "personal_offers": "personal_offers",
    }.items():
        actual_df = Table(spark, f"{output_dir}/{table_name}").read()
        assert_same_rows(actual_df, run_sql_definition(data_dir, query_name))
