"""Check that parsing uses bounded Python memory regardless of the number of pages per task."""

import tracemalloc
from datetime import datetime

import pytest

from hirelake.operators import sizing
from hirelake.pages.parsing import parse_anchors, parse_pages, small_page_transfers
from hirelake.pages.queries import extraction_rejects
from hirelake.plans.page_warehouse import pages_to_warehouse
from hirelake.plans.site_exports import four_site_file_export
from hirelake.plans.site_loads import initial_raw_load
from hirelake.streaming.loading import stream_page_load
from tests.support import create_df, collect_sorted_tuples, write_inputs

BASE_URL = "https://jobs.example/"
NUM_VACANCIES = 400
SCRIPT_BYTES = 50_000
HTML_BYTES = NUM_VACANCIES * SCRIPT_BYTES
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
EXPECTED_DESCRIPTIONS = sorted(
    (f"{BASE_URL}{n}", f"Вакансия {n}") for n in range(NUM_VACANCIES)
)


def _make_page_capture(page_id, kind, html):
    return (
        page_id,
        f"{BASE_URL}{page_id}",
        html,
        "fintech",
        None,
        kind,
        datetime(2025, 1, 1, 9),
    )


def _make_detail_page(page_id, script_bytes):
    # Synthetic page: the script is only padding to control the page size.
    html = f'<script>{"x" * script_bytes}</script><a class=dyzaXu href="">Вакансия {page_id}</a>'
    return _make_page_capture(page_id, "detail", html)


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    fields = "<i class=gM3bvP>Инженер</i>" * 3
    cards = "".join(
        f"<p class=eM3bvP><a href={n}></a>{fields}</p>" for n in range(NUM_VACANCIES)
    )
    details = [_make_detail_page(n, SCRIPT_BYTES) for n in range(NUM_VACANCIES)]
    captures = [*details, _make_page_capture(NUM_VACANCIES, "listing", cards)]
    return write_inputs(tmp_path_factory.mktemp("heavy"), captures=captures)


@pytest.fixture
def peak_bytes(spark, tmp_path, monkeypatch):
    """Track peak Python task memory, excluding input batches, when one task processes all pages."""
    df_class = type(spark.range(0))
    peaks_path = tmp_path / "peaks"
    map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            batches = list(batches)
            tracemalloc.start()
            try:
                yield from func(iter(batches))
                with peaks_path.open("a") as file:
                    print(tracemalloc.get_traced_memory()[1], file=file)
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(sizing, "SPLIT_BYTES", 0)
    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return lambda: max(map(int, peaks_path.read_text().split()))


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Track the largest Arrow batch sent to Python, in bytes, when one task processes all pages."""
    df_class = type(spark.range(0))
    sizes_path = tmp_path / "sizes"
    map_in_arrow = df_class.mapInArrow

    def record_batch_size(batch):
        with sizes_path.open("a") as file:
            print(batch.nbytes, file=file)
        return batch

    def traced_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(sizing, "SPLIT_BYTES", 0)
    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return lambda: max(map(int, sizes_path.read_text().split()))


def test_parsed_content_matches_page_id_for_mixed_page_sizes(spark):
    sizes = dict.fromkeys(range(0, 2000, 3), 5000) | dict.fromkeys(
        [0, 700, 701, 2999], 3_000_000
    )
    page_ids = range(3000)
    rows = [
        (
            _make_detail_page(n, sizes[n])
            if n in sizes
            else _make_page_capture(n, "detail", None)
        )
        for n in page_ids
    ]
    captures_df = create_df(spark, rows, "captures").coalesce(1)
    expected = [(n, f"Вакансия {n}" if n in sizes else None) for n in page_ids]
    pages_df = parse_pages(captures_df).select("page_id", "description")
    anchors_df = parse_anchors(captures_df).selectExpr("page_id", "anchors[0].anchor")
    assert sorted(pages_df.collect()) == sorted(anchors_df.collect()) == expected


def test_export_uses_bounded_memory(spark, heavy_dir, peak_bytes):
    assert (
        collect_sorted_tuples(
            four_site_file_export(spark, heavy_dir), "link", "description"
        )
        == EXPECTED_DESCRIPTIONS
    )
    assert peak_bytes() < HTML_BYTES / 2


def test_warehouse_build_uses_bounded_memory(spark, heavy_dir, peak_bytes):
    assert (
        collect_sorted_tuples(
            pages_to_warehouse(spark, heavy_dir), "link", "description"
        )
        == EXPECTED_DESCRIPTIONS
    )
    assert peak_bytes() < HTML_BYTES / 2


def test_initial_load_uses_bounded_memory(spark, heavy_dir, peak_bytes):
    assert (
        collect_sorted_tuples(initial_raw_load(spark, heavy_dir), "link", "description")
        == EXPECTED_DESCRIPTIONS
    )
    assert peak_bytes() < HTML_BYTES / 2


def test_warehouse_build_limits_arrow_batch_size(spark, heavy_dir, largest_batch):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    assert (
        collect_sorted_tuples(
            pages_to_warehouse(spark, heavy_dir), "link", "description"
        )
        == EXPECTED_DESCRIPTIONS
    )
    assert largest_batch() < HTML_BYTES / 10
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


def test_page_exceeding_batch_limit_is_not_truncated(spark):
    rows = [
        _make_detail_page(n, size) for n, size in enumerate([3_000_000, 10, 3_000_000])
    ]
    with small_page_transfers(spark):
        pages = parse_pages(create_df(spark, rows, "captures").coalesce(1)).collect()
    assert sorted(page.description for page in pages) == [
        f"Вакансия {n}" for n in range(3)
    ]


def test_batch_limit_is_restored_after_failure(spark):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    with pytest.raises(OSError), small_page_transfers(spark):
        raise OSError
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


@pytest.mark.parametrize("load", [initial_raw_load, four_site_file_export])
def test_site_load_limits_arrow_batch_size(spark, heavy_dir, largest_batch, load):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    assert (
        collect_sorted_tuples(load(spark, heavy_dir), "link", "description")
        == EXPECTED_DESCRIPTIONS
    )
    assert largest_batch() < HTML_BYTES / 10
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


@pytest.mark.parametrize("job", [extraction_rejects, stream_page_load])
def test_arrow_batch_size_is_limited_for_large_listings(
    spark, tmp_path, largest_batch, job
):
    # Synthetic pages: each has a padding script, one valid card and one malformed card.
    script = f"<script>{'x' * SCRIPT_BYTES}</script>"
    fields = "<i class=gM3bvP>Инженер</i>" * 3
    page_template = (
        f"{script}<p class=eM3bvP><a href=%d></a>{fields}</p><p class=eM3bvP></p>"
    )
    captures = [
        _make_page_capture(n, "listing", page_template % n)
        for n in range(NUM_VACANCIES)
    ]
    assert (
        job(spark, write_inputs(tmp_path, captures=captures)).count() == NUM_VACANCIES
    )
    assert largest_batch() < HTML_BYTES / 10
