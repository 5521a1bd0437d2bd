"""HTML parsing. Pages are parsed in Arrow batches within the tasks that scan them."""

import logging
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from hirelake.pages import dom, layouts
from hirelake.pages.dom import Selector, Page, select_first
from hirelake.pages.layouts import CARD_FIELDS, DETAIL_FIELDS, LAYOUTS, Layout

# Pickle these modules by value so executors don't need the package installed.
for _module in (dom, layouts, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_PAGE_COLUMNS = ["page_id", "source", "kind", "url", "term", "captured_at"]

# As Python objects, pages and their content take several times the memory of their Arrow batch.
_MAX_BATCH_PAGES = 512
_MAX_BATCH_HTML_BYTES = 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _string_fields(*names: str) -> list[pa.Field]:
    return [pa.field(name, pa.string()) for name in names]


_CARD_TYPE = pa.struct(
    [*_string_fields("href", *CARD_FIELDS), pa.field("complete", pa.bool_())]
)
_CONTENT_TYPE = pa.struct(
    [pa.field("cards", pa.list_(_CARD_TYPE)), *_string_fields(*DETAIL_FIELDS)]
)
_ANCHORS_TYPE = pa.struct(
    [pa.field("anchors", pa.list_(pa.struct(_string_fields("href", "anchor"))))]
)


def parse_pages(captures: DataFrame) -> DataFrame:
    """Return one row per capture, replacing the HTML with the fields in its site's layout.

    Listing pages populate ``cards``, which is null if the container is missing. Detail pages
    populate ``name``, ``tags`` and ``description``. Duplicate captures are preserved:
    callers deduplicate their much smaller results to avoid shuffling HTML.
    """
    return _map_pages(captures, _read_content, _CONTENT_TYPE)


def parse_anchors(captures: DataFrame) -> DataFrame:
    """Return one row per capture, replacing the HTML with the ``anchors`` that have an href."""
    return _map_pages(captures, _read_anchors, _ANCHORS_TYPE)


@contextmanager
def small_page_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python workers to roughly the parsing batch size.

    A worker keeps each whole batch in memory, and still holds it while receiving the next.
    Spark reads the limit when an action runs, so the ``with`` block must enclose the action.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    limit = str(_MAX_BATCH_HTML_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, limit)
    try:
        yield
    finally:
        # If another thread had already set the limit, don't reapply it after that thread resets it.
        if previous_limit != limit:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def _map_pages(
    captures: DataFrame,
    parser: Callable[[str, str, str], dict],
    result_type: pa.StructType,
) -> DataFrame:
    def parse_page(source: str, kind: str, html: str | None) -> dict:
        """Parse one page. On any error, log it and return an empty result so the page is rejected."""
        try:
            return parser(source, kind, html) if html else {}
        except Exception:
            logging.getLogger("hirelake.pages").exception(
                "could not read a %s page", source
            )
            return {}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            pages = zip(
                *(batch[name].to_pylist() for name in ("source", "kind", "html"))
            )
            results = [parse_page(*page) for page in pages]
            yield batch.drop_columns("html").append_column(
                "found", pa.array(results, result_type)
            )

    # Replace invalid UTF-8 so a page truncated mid-character doesn't fail the task.
    pages = captures.selectExpr(
        *_PAGE_COLUMNS,
        "coalesce(html != '', false) AS has_html",
        "make_valid_utf8(html) AS html",
    )
    schema = StructType(pages.schema.fields[:-1]).add(
        "found", from_arrow_type(result_type)
    )
    return pages.mapInArrow(parse_batches, schema).selectExpr(
        "* EXCEPT (found)", "found.*"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row count and HTML byte limits. An oversized page gets its own batch."""
    for batch in batches:
        start = batch_bytes = 0
        for index, size in enumerate(
            pc.binary_length(batch["html"]).fill_null(0).to_pylist()
        ):
            is_full = (
                index - start == _MAX_BATCH_PAGES
                or batch_bytes + size > _MAX_BATCH_HTML_BYTES
            )
            if is_full and index > start:
                yield batch[start:index]
                start, batch_bytes = index, 0
            batch_bytes += size
        yield batch[start:]


def _read_content(source: str, kind: str, html: str) -> dict:
    layout = LAYOUTS.get(source)
    if layout is None or kind not in ("listing", "detail"):
        return {}
    page = Page(html)
    if kind == "detail":
        elements = {
            name: select_first(page, 0, chain)
            for name, chain in layout.detail_fields.items()
        }
        return {
            name: page.lines(element) for name, element in elements.items() if element
        }
    container = select_first(page, 0, layout.container)
    if container is None:
        return {}
    return {
        "cards": [
            _read_card(page, card, layout) for card in layout.card.find(page, container)
        ]
    }


def _read_card(page: Page, card: int, layout: Layout) -> dict:
    elements = {
        name: select_first(page, card, chain)
        for name, chain in layout.card_fields.items()
    }
    fields = {name: page.text(element) for name, element in elements.items() if element}
    link = select_first(page, card, layout.link)
    href = page.attribute(link, "href") if link else None
    return {**fields, "href": href, "complete": len(fields) == len(elements)}


def _read_anchors(source: str, kind: str, html: str) -> dict:
    page = Page(html)
    return {
        "anchors": [
            {"href": href, "anchor": page.text(anchor)}
            for anchor in Selector(tag="a").find(page, 0)
            if (href := page.attribute(anchor, "href")) is not None
        ]
    }
