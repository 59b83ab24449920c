"""Fetching pages over HTTP on the executors.

URLs are deduplicated and spread over tasks by Spark; each task fetches its
URLs with a small thread pool (bounded concurrency per task) and a timeout
per request, returning one row per URL with status, body, error and fetch
time. Bodies are decoded by the character set that the answer declares, in
its header or else in the page itself.
"""

from __future__ import annotations

import datetime as dt
import re
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, http_status int, html string, error string, fetched_at timestamp"
_ARROW = pa.schema(
    [("url", pa.string()), ("http_status", pa.int32()), ("html", pa.string()), ("error", pa.string()),
     ("fetched_at", pa.timestamp("us", tz="UTC"))]
)


#: URLs that a task holds the answers of at once.
PAGES_AT_ONCE = 64
#: A character set declared in the first part of a page.
META_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.IGNORECASE)


def decode_body(body: bytes, declared: str | None) -> str:
    """The text of a page: by its byte order mark, the header's character set, its own declaration, or UTF-8.

    Bytes that don't fit become replacement characters; an unknown set counts as not declared.
    """
    in_page = META_CHARSET.search(body[:2048])
    marked = "utf-8-sig" if body.startswith(b"\xef\xbb\xbf") else None
    for name in (marked, declared, in_page and in_page[1].decode("ascii"), "utf-8"):
        try:
            if name:
                return body.decode(name, errors="replace")
        except LookupError:
            continue
    raise AssertionError("UTF-8 is always known")


def fetch_one(url: str, timeout: float) -> dict:
    """GET one URL: its status and body, or the error that stopped it."""
    now = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = decode_body(resp.read(), resp.headers.get_content_charset())
            status = getattr(resp, "status", None) or 200
            return {"url": url, "http_status": status, "html": body, "error": None, "fetched_at": now}
    except urllib.error.HTTPError as exc:
        return {"url": url, "http_status": exc.code, "html": None, "error": f"HTTP {exc.code}", "fetched_at": now}
    except Exception as exc:
        return {"url": url, "http_status": None, "html": None, "error": f"{type(exc).__name__}: {exc}", "fetched_at": now}


def _fetcher(timeout: float, workers: int, fail_on_error: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                urls = batch.column("url").to_pylist()
                for first in range(0, len(urls), PAGES_AT_ONCE):
                    rows = list(pool.map(lambda u: fetch_one(u, timeout), urls[first : first + PAGES_AT_ONCE]))
                    if fail_on_error:
                        bad = [r for r in rows if r["error"] is not None]
                        if bad:
                            raise RuntimeError(f"fetch failed for {bad[0]['url']}: {bad[0]['error']}")
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return run


def fetch_pages(
    urls: DataFrame,
    timeout: float = 20.0,
    on_error: str = "quarantine",
    workers_per_task: int = 8,
    partitions: int = 32,
) -> DataFrame:
    """Fetch each distinct URL once, dealt to ``partitions`` tasks. Store the result: reading it again fetches again.

    ``on_error='fail'`` fails the job on the first 4xx/5xx or network error
    (so a sink written afterwards commits nothing); ``'quarantine'`` keeps
    failures as rows with ``error`` set, to be stored apart.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(partitions, "url").mapInArrow(_fetcher(timeout, workers_per_task, on_error == "fail"), FETCH_SCHEMA)
