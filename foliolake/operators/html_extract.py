"""Distributed HTML extraction: one Arrow pass per page on the executors.

Each function maps a DataFrame of stored pages ``(page_id, url, html)`` to
rows of raw extracted strings with ``mapInArrow``; pages stay in their scan
partitions (no shuffle), only the needed columns enter Python, and typing,
URL checks and joins happen afterwards in native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from foliolake.functions import html as H
from foliolake.workspace import spread_for_parsing

#: Pages whose parsed rows a task holds at a time.
PAGES_AT_ONCE = 256

LISTING_ITEMS_SCHEMA = (
    "page_id bigint, item_no int, title string, price_text string, availability string, "
    "rating_classes array<string>, detail_url string, source_page string, error string"
)
DETAIL_FIELDS_SCHEMA = (
    "page_id bigint, attributes array<struct<attribute:string,value:string>>, "
    "table_error string, description string, category string"
)
PAGE_FIELDS_SCHEMA = (
    "page_id bigint, url string, items array<struct<title:string,price_text:string,availability:string,"
    "rating_classes:array<string>,detail_url:string,error:string>>, "
    "attributes array<struct<attribute:string,value:string>>, table_error string, description string, category string"
)
PAGE_LINKS_SCHEMA = "page_id bigint, link_no int, href string, url string"

_LISTING_ARROW = pa.schema(
    [
        ("page_id", pa.int64()), ("item_no", pa.int32()), ("title", pa.string()),
        ("price_text", pa.string()), ("availability", pa.string()),
        ("rating_classes", pa.list_(pa.string())), ("detail_url", pa.string()),
        ("source_page", pa.string()), ("error", pa.string()),
    ]
)
_DETAIL_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("attributes", pa.list_(pa.struct([("attribute", pa.string()), ("value", pa.string())]))),
        ("table_error", pa.string()), ("description", pa.string()), ("category", pa.string()),
    ]
)
_ITEM_ARROW = pa.struct([(f.name, f.type) for f in _LISTING_ARROW if f.name not in ("page_id", "item_no", "source_page")])
_PAGE_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("items", pa.list_(_ITEM_ARROW)), *list(_DETAIL_ARROW)[1:]])
_LINKS_ARROW = pa.schema(
    [("page_id", pa.int64()), ("link_no", pa.int32()), ("href", pa.string()), ("url", pa.string())]
)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small slices: parsed rows take far more memory than the pages they come from."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _pages(batches: Iterator[pa.RecordBatch]):
    for batch in _few(batches):
        cols = batch.to_pydict()
        yield zip(cols["page_id"], cols["url"], cols["html"])


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _pages(batches):
        rows = []
        for page_id, url, html in pages:
            for n, item in enumerate(H.listing_items(html, url), start=1):
                rows.append({"page_id": page_id, "item_no": n, "source_page": url, **item})
        yield pa.RecordBatch.from_pylist(rows, schema=_LISTING_ARROW)


def _detail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _pages(batches):
        rows = []
        for page_id, _url, html in pages:
            fields = H.detail_fields(html)
            fields["attributes"] = [{"attribute": k, "value": v} for k, v in fields["attributes"]]
            rows.append({"page_id": page_id, **fields})
        yield pa.RecordBatch.from_pylist(rows, schema=_DETAIL_ARROW)


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _pages(batches):
        rows = []
        for page_id, url, html in pages:
            root = H.parse_html(html)
            fields = H.product_fields(root)
            fields["attributes"] = [{"attribute": k, "value": v} for k, v in fields["attributes"]]
            rows.append({"page_id": page_id, "url": url, "items": H.product_items(root, url), **fields})
        yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_ARROW)


def _incomplete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        bad = [H.incomplete_rows(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(bad, pa.int64())], names=["page_id", "bad_rows"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _pages(batches):
        rows = []
        for page_id, url, html in pages:
            for n, (href, target) in enumerate(H.page_links(html, url), start=1):
                rows.append({"page_id": page_id, "link_no": n, "href": href, "url": target})
        yield pa.RecordBatch.from_pylist(rows, schema=_LINKS_ARROW)


def _input(pages: DataFrame) -> DataFrame:
    """The parse input: pages stay where they are scanned, or are dealt anew if the session asks for it."""
    return spread_for_parsing(pages.select("page_id", "url", "html"))


def extract_listing_items(pages: DataFrame) -> DataFrame:
    """One row per article.product_pod of each page, with raw strings and any error."""
    return _input(pages).mapInArrow(_listing, LISTING_ITEMS_SCHEMA)


def extract_detail_fields(pages: DataFrame) -> DataFrame:
    """One row per detail page: attribute pairs, table error, description, category."""
    return _input(pages).mapInArrow(_detail, DETAIL_FIELDS_SCHEMA)


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """One row per page with both its listing items and its detail fields, from a single parse."""
    return _input(pages).mapInArrow(_fields, PAGE_FIELDS_SCHEMA)


def count_incomplete_rows(pages: DataFrame) -> DataFrame:
    """(page_id, bad_rows): rows of each page's product tables that lack a th or a td."""
    return _input(pages).mapInArrow(_incomplete, "page_id bigint, bad_rows bigint")


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per a element with an href, resolved against the page URL."""
    return _input(pages).mapInArrow(_links, PAGE_LINKS_SCHEMA)
