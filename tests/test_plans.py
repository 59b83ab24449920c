"""Physical plan shape: native code where promised, one parse per page, few shuffles."""

from __future__ import annotations

import contextlib
import io

from foliolake.operators.html_extract import extract_page_fields
from foliolake.plans import books, crawl, web


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_curated_books_plan_is_native_with_two_shuffles(spark, small_dir):
    plan = plan_text(books.books_curated(spark, small_dir, run_date="2026-05-07"))
    assert "Python" not in plan and "ArrowEval" not in plan
    # One exchange per deduplicated side; the enrichment join reuses both.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastExchange" in plan  # the publisher facts, after a size check
    assert "WindowGroupLimit" in plan


def test_curated_web_plan_is_native(spark, small_dir):
    plan = plan_text(web.web_catalog_curated(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_crawl_extract_reads_and_parses_each_page_once(spark, small_dir):
    whole = crawl.Crawl.read(spark, small_dir)
    parse = plan_text(extract_page_fields(whole.usable_pages))
    assert parse.count("FileScan parquet") == parse.count("MapInArrow") == 1
    later = plan_text(whole.parsed().extracted)
    assert "MapInArrow" not in later and "html:string" not in later  # what follows reads no page again
