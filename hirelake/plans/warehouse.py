"""Nightly warehouse refresh. Each layer is built from the persisted upstream layer."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, split

from hirelake.cards.details import get_latest_details
from hirelake.cards.duplicates import select_cards_with_links
from hirelake.functions.phrases import pay_range, valid_salary_or_null
from hirelake.functions.text import has_content
from hirelake.history.snapshots import is_on_or_after_first_day, collect_site_days
from hirelake.marts import companies, requests, salaries, technologies
from hirelake.marts.core import build_core_rows
from hirelake.plans.core_layer import core_table, refresh_core
from hirelake.plans.layers import build_layers
from hirelake.plans.log_storage import log_table, stored_log
from hirelake.plans.mart_layer import publish_standard_marts
from hirelake.plans.site_runs import with_default_company
from hirelake.plans.snapshot_merge import merge_cards, get_last_merged_days
from hirelake.session import run_concurrently, new_scratch_dir
from hirelake.sources.arrivals import fingerprint_inputs, unread_rows
from hirelake.sources.inputs import read_input, read_lexicon
from hirelake.sources.journal import Journal
from hirelake.sources.table import Table
from hirelake.vacancy import VACANCY_KEY


def with_fetched_texts(vacancies: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich vacancies with the latest fetched description and tags, and fill in missing names."""
    latest_details = get_latest_details(
        details.filter(has_content("description"))
    ).selectExpr(*VACANCY_KEY, "struct(name, description) AS fetched", "tags")
    return vacancies.join(latest_details, VACANCY_KEY, "left").selectExpr(
        "* EXCEPT (name, description, fetched)",
        "coalesce(nullif(name, ''), fetched.name, '') AS name",
        "coalesce(fetched.description, description) AS description",
    )


def with_stated_salary(core: DataFrame) -> DataFrame:
    """Fill a missing salary with the first amount on the description's pay line."""
    stated_salary = valid_salary_or_null(coalesce("pay.salary_from", "pay.salary_to"))
    return (
        core.withColumn("pay", pay_range(split("description", "\n")))
        .withColumn("salary", coalesce("salary", stated_salary))
        .drop("pay")
    )


def _get_last_download_dates(log: DataFrame) -> dict[str, date]:
    last_downloads = log.groupBy("source").agg(F.max("date_of_download").alias("day"))
    return {source: day for source, (day,) in collect_site_days(last_downloads).items()}


def _merge_new_cards(
    log: Table, cards: DataFrame, new_cards: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Merge each site's snapshots starting from its last logged day, which may have new cards.

    If ``new_cards`` has late data for an earlier day, replay all snapshots since ``baseline``.
    """
    watermarks = get_last_merged_days(log)
    has_late_data = (
        watermarks
        and not select_cards_with_links(
            new_cards.filter(~is_on_or_after_first_day("seen_at", watermarks))
        ).isEmpty()
    )
    start_days = (
        _get_last_download_dates(baseline)
        if has_late_data
        else watermarks or _get_last_download_dates(log.read())
    )
    cards = cards.filter(is_on_or_after_first_day("seen_at", start_days))
    return merge_cards(
        log,
        cards,
        collect_site_days(select_cards_with_links(cards)),
        baseline if has_late_data else None,
    )


def _publish_marts(core: DataFrame, data_dir: str, output_dir: str) -> DataFrame:
    spark = core.sparkSession
    company_units = read_input(spark, data_dir, "companies")
    user_requests = read_input(spark, data_dir, "user_requests")
    mart_builders = {
        "industry_share": partial(companies.industry_shares, core, company_units),
        "top_stack": partial(technologies.top_technologies, core),
        "salary_by_level": partial(salaries.by_direction_and_level, core),
        "personal_offers": partial(
            requests.best_offers, core, company_units, user_requests
        ),
    }

    def publish(name: str) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(mart_builders[name]())

    publish_standard = partial(publish_standard_marts, core, output_dir)
    return run_concurrently(
        spark, publish_standard, *(partial(publish, name) for name in mart_builders)
    )[0]


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the log, core and marts up to the latest site snapshots and return the core table.

    All snapshots missing from ``raw_log`` are merged in order, so a failed or skipped nightly run
    loses no data. Vacancies with new versions or fetches are enriched with the fetched texts and
    site defaults, then upserted into ``core``, from which the marts are built. Each layer is
    recorded in ``refresh_layers``, and a retry on the same input skips the completed layers.

    Late-arriving cards append correction rows to the log. This requires the earlier cards to
    still be present in the input.
    """
    output_dir = output_dir or new_scratch_dir(spark, "warehouse")
    core = core_table(spark, output_dir)
    lexicon = read_lexicon(spark, data_dir)
    cards, details, sites = (
        read_input(spark, data_dir, name)
        for name in ("listing_cards", "detail_texts", "sites")
    )

    def classify(current: DataFrame, changed_keys: DataFrame | None) -> DataFrame:
        vacancies = with_default_company(current.replace("", None, ["company"]), sites)
        matched_details = (
            details
            if changed_keys is None
            else details.join(changed_keys, VACANCY_KEY, "left_semi")
        )
        return with_stated_salary(
            build_core_rows(with_fetched_texts(vacancies, matched_details), lexicon)
        )

    def build_raw() -> DataFrame:
        log = stored_log(spark, data_dir, output_dir)
        with unread_rows(cards, f"{output_dir}/raw_card_files") as new_cards:
            return _merge_new_cards(
                log, cards, new_cards, read_input(spark, data_dir, "raw_vacancies")
            )

    def build_core() -> DataFrame:
        log = log_table(spark, output_dir)
        rules_fingerprint = fingerprint_inputs(lexicon.entries, sites)
        with unread_rows(details, f"{output_dir}/core_detail_files") as new_details:
            return refresh_core(
                core, log, classify, rules_fingerprint, also=new_details
            )

    layers = {
        "raw": build_raw,
        "core": build_core,
        "mart": lambda: _publish_marts(core.read(), data_dir, output_dir),
    }
    input_fingerprint = fingerprint_inputs(cards, details, sites, lexicon.entries)
    build_layers(
        layers, Journal(spark, f"{output_dir}/refresh_layers"), input_fingerprint
    )
    return core.read()
