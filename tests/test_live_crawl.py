"""The live crawl over a made-up web: two rounds, failed answers, reruns; and how single pages are fetched."""

from __future__ import annotations

import datetime as dt
import email.message
import io
import os
import urllib.error
import urllib.request
import urllib.response

import pytest
from pyspark.sql import functions as F

from foliolake.plans.live_crawl import crawl_shops
from foliolake.schemas import CATALOG_SITES
from foliolake.sources.http import decode_body, fetch_one, fetch_pages
from tests.test_crawl import BASE, DAY1, DAY2, detail_html, listing_html, product

ITEM = "https://shop.test/catalogue/item-{}/index.html"


def web(spark, pages):
    """Answers from a dictionary of URL to (status, html), and 404 for all other URLs."""
    known = spark.createDataFrame([(u, s, h) for u, (s, h) in pages.items()], "url string, http_status int, html string")

    def fetch(urls):
        found = urls.join(known, "url", "left")
        return found.select("url", F.coalesce("http_status", F.lit(404)).alias("http_status"), "html", F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("fetched_at"))

    return fetch


def test_crawl_follows_listings_and_keeps_failures(spark, work_dir):
    unreadable = listing_html([product(3)]).replace("£13.03", "N/A")
    pages = {BASE: (200, listing_html([product(1), product(2)]) + unreadable), ITEM.format(1): (200, detail_html(product(1))), ITEM.format(2): (503, None)}
    sites = spark.createDataFrame([(1, BASE, 2), (2, "https://closed.test/page-1.html", 0)], CATALOG_SITES)
    crawl, bronze = f"{work_dir}/crawl", f"{work_dir}/bronze"
    run = lambda day, pages=pages: sorted((r.url, r.kind, r.http_status, r.html) for r in crawl_shops(sites, day, crawl, bronze, web(spark, pages)).collect())
    page2 = BASE.replace("page-1", "page-2")
    want = sorted([(BASE, "listing", *pages[BASE]), (page2, "listing", 404, None), *((u, "detail", *pages[u]) for u in (ITEM.format(1), ITEM.format(2)))])
    assert run(DAY1) == want
    assert run(DAY2, {BASE: (200, listing_html([]))})[0][1:3] == ("listing", 200)
    assert run(DAY1) == want
    landed = spark.read.json(f"{bronze}/books_web")
    assert [(r.upc, str(r.ingestion_date)) for r in landed.select("upc", "ingestion_date").collect()] == [("u1", str(DAY1))]
    quarantine = {(r.url, r.reason) for r in spark.read.parquet(f"{crawl}/quarantine/crawl_date={DAY1}").collect()}
    assert {(page2, "answered 404"), (ITEM.format(2), "answered 503")} <= quarantine
    assert any(url == BASE and reason.startswith("unreadable price") for url, reason in quarantine)
    assert sorted(os.listdir(f"{crawl}/answers")) == [f"crawl_date={DAY1}", f"crawl_date={DAY2}"]


def test_no_shops_crawl_nothing(spark, work_dir):
    sites = spark.createDataFrame([], CATALOG_SITES)
    assert crawl_shops(sites, DAY1, f"{work_dir}/crawl", f"{work_dir}/bronze", web(spark, {"u": (200, "")})).count() == 0


def test_bodies_are_decoded_as_declared():
    assert decode_body("Prix £5 é".encode("latin-1"), "iso-8859-1") == "Prix £5 é"
    page = '<html><head><META content="text/html; charset=windows-1252"></head>“£5”'
    assert decode_body(page.encode("cp1252"), None) == page
    assert decode_body("<meta charset='no-such-set'>é".encode(), "neither") == "<meta charset='no-such-set'>é"
    assert decode_body(b"\xef\xbb\xbfa\xff", "latin-1") == "a\ufffd"
    assert decode_body(b"", None) == ""


class MadeUpWeb(urllib.request.BaseHandler):
    """Answers requests within the process."""

    def made_open(self, request):
        if request.host == "gone":
            raise urllib.error.HTTPError(request.full_url, 404, "gone", email.message.Message(), io.BytesIO())
        assert request.timeout == 20
        headers = email.message.Message()
        headers["Content-Type"] = "text/html; charset=iso-8859-1"
        return urllib.response.addinfourl(io.BytesIO("é".encode("latin-1")), headers, request.full_url, 200)


def test_one_request_gives_status_and_text_or_the_error(monkeypatch):
    monkeypatch.setattr(urllib.request, "_opener", urllib.request.build_opener(MadeUpWeb))
    answers = [fetch_one(url, 20) for url in ("made://shop/", "made://gone/", "no-scheme")]
    assert [(a["http_status"], a["html"]) for a in answers] == [(200, "é"), (404, None), (None, None)]
    assert answers[1]["error"] == "HTTP 404" and "ValueError" in answers[2]["error"]


def test_fetching_fails_or_keeps_the_failure(spark, work_dir):
    with open(f"{work_dir}/page.html", "w") as page:
        page.write("text")
    urls = spark.createDataFrame([(f"file://{work_dir}/page.html",), (f"file://{work_dir}/page.html",), ("made://nowhere",), (None,)], "url string")
    found = {r.url.rpartition("/")[2]: (r.http_status, r.html, r.error is None) for r in fetch_pages(urls, partitions=3).collect()}
    assert found == {"page.html": (200, "text", True), "nowhere": (None, None, False)}
    with pytest.raises(Exception, match="fetch failed"):
        fetch_pages(urls, on_error="fail", partitions=3).collect()
