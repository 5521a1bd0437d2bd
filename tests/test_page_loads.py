"""Test the load and export jobs that read captured pages."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from hirelake.plans.market_refresh import pages_to_market_mart
from hirelake.plans.page_warehouse import pages_to_warehouse
from hirelake.plans.site_exports import (
    EXPORT_HEADERS,
    four_site_file_export,
    portal_search_export,
)
from hirelake.plans.site_loads import initial_raw_load, legacy_two_site_load
from hirelake.sources.journal import Journal
from hirelake.sources.table import Table
from tests import plain_pages as plain
from tests.support import (
    collect_dicts,
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    select_keys,
    stopped_before_publishing,
    write_inputs,
)


class ExpectedData:
    """The cards, details and settings of a data directory, as plain Python values."""

    def __init__(self, data_dir, tmp_dir):
        self.sites = {
            site["source"]: site for site in read_input_rows(data_dir, "sites")
        }
        self.details = [
            row for row in plain.details(data_dir) if row["description"] is not None
        ]
        self.csv_terms = {
            row["full_name"]
            for row in run_sql_definition(data_dir, "read_search_terms")
            if row["file_name"] == "terms.csv"
        }
        self.json_terms = {
            term
            for row in run_sql_definition(data_dir, "read_site_config")
            for term in row["terms"]
            if row["file_name"] == "variables.json"
        }
        self.cards = plain.cards(data_dir)
        date_text_rows = [
            {
                "card_id": card_id,
                "date_text": card["date_text"],
                "seen_at": card["captured_at"],
            }
            for card_id, card in enumerate(self.cards)
        ]
        for dates in run_sql_definition(
            write_inputs(tmp_dir, listing_cards=date_text_rows), "card_dates"
        ):
            card = self.cards[dates["card_id"]]
            card |= {
                "russian": dates["russian"],
                "mixed": dates["russian"] or dates["english"],
            }
            if card["source"] == "fintech":
                card["company"] = self.sites["fintech"]["default_company"]

    def distinct_cards(self, sources, terms, fields=tuple(plain.EMPTY_FIELDS)):
        """Deduplicate matching cards by source, day, link and ``fields``, keeping the last."""
        return {
            tuple(card[name] for name in ("source", "day", "link", *fields)): card
            for card in self.cards
            if card["source"] in sources
            and (card["term"] in terms or card["source"] == "fintech")
        }.values()

    def detail_of(self, card):
        matching_details = [
            row
            for row in self.details
            if (row["source"], row["link"]) == (card["source"], card["link"])
            and row["captured_at"].date() <= card["day"]
        ]
        return (
            matching_details[-1]
            if matching_details
            else dict.fromkeys(["name", "tags", "description"])
        )


@pytest.fixture(scope="session")
def expected(data_dir, tmp_path_factory):
    return ExpectedData(data_dir, tmp_path_factory.mktemp("dates"))


def test_initial_raw_load(spark, data_dir, output_dir, expected):
    expected_rows = [
        {
            **{
                name: card[name] or ""
                for name in ("name", "location", "level", "company")
            },
            **select_keys(card, "source", "link"),
            "description": expected.detail_of(card)["description"] or "",
            "date_created": card["russian"] or card["day"],
            "date_of_download": card["day"],
            **{
                "salary": None,
                "date_closed": None,
                "status": "existing",
                "version": 1,
                "sign": 1,
            },
        }
        for card in expected.distinct_cards(
            ["social", "bank", "fintech"], expected.json_terms
        )
    ]
    assert_same_rows(initial_raw_load(spark, data_dir, output_dir), expected_rows)
    report = Journal(spark, f"{output_dir}/initial_load/report").latest()
    counts = Counter({source: outcome["rows"] for source, outcome in report.items()})
    assert counts == Counter(row["source"] for row in expected_rows)


def test_legacy_two_site_load(spark, data_dir, expected):
    cards = [
        *expected.distinct_cards(["social"], expected.json_terms),
        *expected.distinct_cards(["bank"], expected.json_terms, fields=()),
    ]
    expected_rows = [
        {
            **select_keys(card, "source", "link", "name", "location", "company"),
            "date": str(card["mixed"] or ""),
            "date_of_download": card["day"],
        }
        for card in cards
    ]
    assert_same_rows(legacy_two_site_load(spark, data_dir), expected_rows)


def test_four_site_file_export(spark, data_dir, expected):
    expected_rows = []
    for card in expected.distinct_cards(plain.SITES, expected.csv_terms):
        detail = expected.detail_of(card)
        date_by_source = {"bank": card["mixed"], "portal": None}
        row = {
            **select_keys(card, "source", "link", "location", "level", "company"),
            **select_keys(detail, "tags", "description"),
            "name": detail["name"] if card["source"] == "portal" else card["name"],
            "vacancy_date": date_by_source.get(card["source"], date(1970, 1, 1)),
            "date_of_download": card["day"],
        }
        expected_rows.append({name: value or None for name, value in row.items()})
    assert_same_rows(four_site_file_export(spark, data_dir), expected_rows)


def test_portal_search_export(spark, data_dir, expected):
    search_urls = {
        f"{expected.sites['portal']['base_url']}?text={term.lower().replace(' ', '+')}"
        for term in expected.csv_terms
    }
    search_results = {
        (card["day"], card["link"], card["company"] or None)
        for card in expected.cards
        if card["source"] == "portal" and card["url"] in search_urls
    }
    null_detail_fields = dict.fromkeys(["name", "tags", "description"])
    expected_rows = [
        {
            "link": link,
            "company": company,
            "date_of_download": day,
            **null_detail_fields,
        }
        for day, link, company in search_results
    ]
    assert_same_rows(portal_search_export(spark, data_dir), expected_rows)


def test_pages_to_market_mart(spark, data_dir, expected):
    last_day = {card["source"]: card["day"] for card in expected.cards}
    aggregates = {}
    for card in {
        (card["source"], card["link"]): card for card in expected.cards
    }.values():
        dimensions = {
            name: card[name] or "unknown" for name in ("source", "company", "location")
        }
        initial_row = {**dimensions, "open_vacancies": 0, "closed_vacancies": 0}
        status = "open" if card["day"] == last_day[card["source"]] else "closed"
        aggregates.setdefault(tuple(dimensions.values()), initial_row)[
            f"{status}_vacancies"
        ] += 1
    assert_same_rows(pages_to_market_mart(spark, data_dir), list(aggregates.values()))


def _compute_expected_versions(expected):
    """Yield each vacancy's versions by replaying its site's daily snapshots in order."""
    cards_by_key = {
        (card["source"], card["link"], card["day"]): card for card in expected.cards
    }
    for source, link in {key[:2] for key in cards_by_key}:
        prev_state, version = None, 0
        for day in sorted({key[2] for key in cards_by_key if key[0] == source}):
            state = prev_state and prev_state | {"status": "closed"}
            if card := cards_by_key.get((source, link, day)):
                detail = expected.detail_of(card)
                default_company = expected.sites[source]["default_company"]
                state = select_keys(card, "location", "level") | select_keys(
                    detail, "description", "tags"
                )
                state["name"] = detail["name"] if source == "portal" else card["name"]
                state["company"] = (
                    default_company if card["company"] is None else card["company"]
                )
                state = {name: value or "" for name, value in state.items()}
                date_created = (
                    prev_state["date_created"] if prev_state else card["russian"] or day
                )
                state |= {"status": "existing", "date_created": date_created}
            if state != prev_state:
                prev_state, version = state, version + 1
                dates = {"date_of_download": day, "date_closed": None if card else day}
                yield {
                    "source": source,
                    "link": link,
                    "version": version,
                    **state,
                    **dates,
                }


def test_raw_log_from_pages_contains_all_versions(
    spark, data_dir, output_dir, expected
):
    core_df = pages_to_warehouse(spark, data_dir, output_dir)
    log_df = Table(spark, f"{output_dir}/from_pages/raw_log").read()

    versions = list(_compute_expected_versions(expected))
    state_df = log_df.filter("sign = 1").drop(
        "row_id", "salary", "sign", "inserted_at", "ym"
    )
    assert_same_rows(state_df, versions)
    columns = ["source", "link", "version", "status", "date_closed"]
    current_rows = {
        (row["source"], row["link"]): select_keys(row, *columns) for row in versions
    }
    assert_same_rows(core_df.select(columns), list(current_rows.values()))
    assert log_df.count() == 2 * len(versions) - len(current_rows)


def test_site_failure_is_isolated_and_rerun_completes_load(spark, tiny_dir, output_dir):
    with stopped_before_publishing("raw_bank"):
        initial_raw_load(spark, tiny_dir, output_dir)
    report = Journal(spark, f"{output_dir}/initial_load/report").latest()
    outcomes = {source: entry["outcome"] for source, entry in report.items()}
    assert outcomes == {"social": "ok", "bank": "failed", "fintech": "ok"}
    social_table = Table(spark, f"{output_dir}/raw_social")
    first_run_rows = collect_dicts(social_table.read())

    assert (
        initial_raw_load(spark, tiny_dir, output_dir).filter("source = 'bank'").count()
        > 0
    )
    assert first_run_rows
    assert_same_rows(social_table.read(), first_run_rows)


def test_single_site_export_writes_standard_csv(spark, odd_dir, output_dir):
    exported_df = four_site_file_export(spark, odd_dir, output_dir, sources=["portal"])

    assert not Table(spark, f"{output_dir}/exports/bank").exists()
    (export_dir,) = Table(spark, f"{output_dir}/exports/portal").current_folders()
    records = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records.extend(csv.DictReader(file, delimiter=";"))
    header = EXPORT_HEADERS["portal"].split(";")
    assert any(row["tags"] == 'SQL;\n"Go"' for row in records)
    assert_same_rows(
        records,
        [
            {name: str(row[name] or "") for name in header}
            for row in collect_dicts(exported_df)
        ],
    )


def test_export_is_idempotent_across_reruns_and_interruptions(
    spark, tiny_dir, output_dir
):
    def read_exported_links():
        files = Path(output_dir, "quick_export/portal").rglob("*.csv")
        lines = (line for file in files for line in file.read_text().splitlines()[1:])
        return sorted(line.split(";")[0] for line in lines)

    first_run_df = portal_search_export(spark, tiny_dir, output_dir)
    expected_links = sorted(row.link for row in first_run_df.collect())
    with stopped_before_publishing("portal"):
        portal_search_export(spark, tiny_dir, output_dir)
    assert read_exported_links() == expected_links != []
    portal_search_export(spark, tiny_dir, output_dir)
    assert read_exported_links() == expected_links


def test_single_site_export_preserves_quarantined_rows_of_other_sites(
    spark, odd_dir, output_dir
):
    four_site_file_export(spark, odd_dir, output_dir, sources=["bank"])
    four_site_file_export(spark, odd_dir, output_dir, sources=["portal"])

    quarantine_df = Table(spark, f"{output_dir}/exports/quarantine").read()
    assert {row.source for row in quarantine_df.collect()} == {"bank", "portal"}


def test_export_rejects_unknown_site(spark, tiny_dir):
    with pytest.raises(ValueError, match="choose sources"):
        four_site_file_export(spark, tiny_dir, sources=["nowhere"])


def test_interrupted_refresh_resumes_from_failed_layer(spark, tiny_dir, output_dir):
    with stopped_before_publishing("market/core"):
        pages_to_market_mart(spark, tiny_dir, output_dir)
    resumed_df = pages_to_market_mart(spark, tiny_dir, output_dir)
    assert_same_rows(resumed_df, pages_to_market_mart(spark, tiny_dir, output_dir))

    journal = Journal(spark, f"{output_dir}/market/layers")
    records = [journal.record(index + 1) for index in range(len(journal))]
    assert [f"{record['layer']} {record['outcome']}" for record in records] == [
        *("raw ok", "core failed"),
        *("core ok", "mart ok"),
        *("raw ok", "core ok", "mart ok"),
    ]
    assert records[-1]["rows"] == resumed_df.count()
