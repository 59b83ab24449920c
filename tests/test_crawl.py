"""The two-level crawl over stored pages, on a small shop made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from foliolake.plans import crawl
from tests.tables import write_tables

BASE = "https://shop.test/catalogue/page-1.html"
DAY1, DAY2 = dt.date(2026, 5, 5), dt.date(2026, 5, 6)
WORDS = ["One", "Two", "Three", "Four", "Five"]


def product(k: int) -> dict:
    return {
        "k": k,
        "title": f"Book {k}" + (" & Co" if k % 10 == 0 else ""),
        "price": 10 + k + k / 100,
        "rating": WORDS[k % 6 - 1] if k % 6 else None,
        "size": k % 7,
        "crumbs": k % 13 != 0,
        "described": k % 5 != 0,
        "has_avail": k % 11 != 0,
    }


def listing_html(products: list[dict]) -> str:
    parts = []
    for p in products:
        stars = f"star-rating {p['rating']}" if p["rating"] else "star-rating"
        prefix = "Â£" if p["k"] % 4 == 0 else "£"
        parts.append(
            f'<article class="product_pod"><p class="{stars}"></p>'
            f'<h3><a href="item-{p["k"]}/index.html" title="{p["title"].replace("&", "&amp;")}">x</a></h3>'
            f'<p class="price_color">{prefix}{p["price"]:.2f}</p>'
            f'<p class="availability instock">\n  In stock\n</p></article>'
        )
    return "<html><body><script>var s='<article class=\"product_pod\">';</script>" + "".join(parts) + "</body></html>"


def detail_html(p: dict, repeat_tax: bool = False) -> str:
    crumbs = '<ul class="breadcrumb"><li><a href="/">Home</a></li><li><a href="c">Cat ' + str(p["k"] % 3) + "</a></li><li>" + p["title"] + "</li></ul>" if p["crumbs"] else ""
    desc = f'<div id="product_description"><h2>D</h2></div><p>About <b>{p["k"]}</b>.</p>' if p["described"] else "<p>orphan</p>"
    rows = [("UPC", f"u{p['k']}"), ("Product Type", "Books"), ("Price (excl. tax)", f"&pound;{p['price']:.2f}"),
            ("Tax", f"&pound;{p['size'] / 100:.2f}"), ("Price (incl. tax)", f"&pound;{p['price'] + p['size'] / 100:.2f}")]
    if repeat_tax:
        rows.append(("Tax", "&pound;9.99"))
    if p["has_avail"]:
        rows.append(("Availability", f"In stock ({p['size']} available)"))
    rows.append(("Number of reviews", str(p["k"] % 8)))
    table = "".join(f"<tr><th>{a}</th><td>{b}</td></tr>" for a, b in rows)
    return f"<html><body>{crumbs}{desc}<table class=\"table table-striped\">{table}</table></body></html>"


def expected_record(p: dict, day: dt.date, source: str, repeat_tax: bool = False) -> tuple:
    avail = f"In stock ({p['size']} available)" if p["has_avail"] else "In stock"
    tax = 9.99 if repeat_tax else p["size"] / 100
    return (
        p["title"], round(p["price"], 2), p["rating"] or "Unknown", avail, p["size"] if p["has_avail"] else None,
        f"Cat {p['k'] % 3}" if p["crumbs"] else "Unknown", f"u{p['k']}", "Books", round(p["price"], 2),
        round(p["price"] + p["size"] / 100, 2), tax, p["k"] % 8,
        f"About{p['k']}." if p["described"] else "", f"https://shop.test/catalogue/item-{p['k']}/index.html",
        source, day,
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    products = [product(k) for k in range(1, 26)]
    page1, page2 = products[:20], products[20:]
    t0 = dt.datetime(2026, 5, 5, 2, 0, tzinfo=dt.timezone.utc)
    rows, pid = [], 0

    def fetch(url, day, html, status=200, minutes=0):
        nonlocal pid
        rows.append((pid, 1, url, day, t0 + dt.timedelta(days=(day - DAY1).days, minutes=minutes), status, html))
        pid += 1

    u1, u2 = BASE, BASE.replace("page-1", "page-2")
    for day in (DAY1, DAY2):
        fetch(u1, day, None, status=503)
        fetch(u1, day, listing_html(page1), minutes=1)
        fetch(u2, day, listing_html(page2 if day == DAY1 else page2[:3]))
        for p in products:
            url = f"https://shop.test/catalogue/item-{p['k']}/index.html"
            if p["k"] == 7 and day == DAY1:
                continue  # never fetched: item 7 has no detail page on day 1
            if p["k"] == 9:
                fetch(url, day, None, status=404)
                fetch(url, day, detail_html(p), minutes=60 * 30)  # late retry, next UTC day
                continue
            fetch(url, day, detail_html(p, repeat_tax=(p["k"] == 3)))
    # An unreadable listing price on page 3 (not crawled: max_pages is 2).
    bad = listing_html([product(30)]).replace("£40.30", "N/A")
    fetch(BASE.replace("page-1", "page-3"), DAY1, bad)
    sites = [(1, BASE, 2), (2, "https://closed.test/catalogue/page-1.html", 0)]
    folder = str(tmp_path_factory.mktemp("shop"))
    write_tables(spark, folder, catalog_sites=sites, crawled_pages=rows)
    return folder, products


def test_web_extract_builds_every_complete_item(spark, shop):
    folder, products = shop
    got = crawl.web_extract(spark, folder).collect()
    want = []
    for day in (DAY1, DAY2):
        page2 = products[20:] if day == DAY1 else products[20:23]
        for p in products[:20]:
            if p["k"] == 7 and day == DAY1:
                continue
            want.append(expected_record(p, day, BASE, repeat_tax=p["k"] == 3))
        want += [expected_record(p, day, BASE.replace("page-1", "page-2")) for p in page2]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_quarantine_names_the_missing_detail_page(spark, shop):
    folder, _ = shop
    q = crawl.web_extract_quarantine(spark, folder).collect()
    reasons = {(r["url"], r["reason"]) for r in q}
    assert ("https://shop.test/catalogue/item-7/index.html", "no usable detail page fetched on the crawl day") in reasons


def test_listing_quarantine_reports_unreadable_price(spark, shop):
    folder, _ = shop
    q = crawl.listing_quarantine(spark, folder).collect()
    assert len(q) == 1 and q[0]["reason"].startswith("unreadable price")


def test_fetch_choice_takes_latest_usable_and_flags_late(spark, shop):
    folder, _ = shop
    rows = {(r["url"], r["crawl_date"]): r for r in crawl.crawl_fetch_latest(spark, folder).collect()}
    first = rows[(BASE, DAY1)]
    assert first["attempts"] == 2 and first["last_status"] == 200 and first["late"] is False
    nine = rows[("https://shop.test/catalogue/item-9/index.html", DAY1)]
    assert nine["attempts"] == 2 and nine["late"] is True


def test_daily_changes_see_dropped_products(spark, shop):
    folder, _ = shop
    changes = {(r["product_page_url"], r["change"]) for r in crawl.web_daily_changes(spark, folder).collect()}
    assert ("https://shop.test/catalogue/item-25/index.html", "dropped") in changes
    assert ("https://shop.test/catalogue/item-7/index.html", "new") in changes


def test_site_report_counts(spark, shop):
    folder, _ = shop
    rep = {(r["site_id"], r["crawl_date"]): r for r in crawl.crawl_site_report(spark, folder).collect()}
    r = rep[(1, DAY1)]
    assert (r["listing_urls"], r["listing_ok"], r["items"], r["records"], r["failed"]) == (2, 2, 25, 24, 1)
    closed = rep[(2, DAY1)]
    assert (closed["listing_urls"], closed["items"]) == (0, 0)


def test_reachability_depths(spark, shop):
    folder, _ = shop
    depth = {(r["url"], r["crawl_date"]): r["depth"] for r in crawl.crawl_reachability(spark, folder).collect()}
    assert depth[(BASE, DAY1)] == 0
    assert depth[("https://shop.test/catalogue/item-1/index.html", DAY1)] == 1
    assert ("https://shop.test/catalogue/page-2.html", DAY1) not in depth  # no link leads there


def test_crawl_resume_lists_missing_detail(spark, shop):
    folder, _ = shop
    todo = {(r["url"], r["kind"]) for r in crawl.crawl_resume(spark, folder, DAY1).collect()}
    assert todo == {("https://shop.test/catalogue/item-7/index.html", "detail")}


def test_page_links_and_parts_agree(spark, shop):
    folder, _ = shop
    attrs = crawl.product_attributes(spark, folder).where("attribute = 'Tax'").collect()
    assert {r["value"] for r in attrs if r["value"] == "£9.99"}
    cats = {r["category"] for r in crawl.breadcrumb_category(spark, folder).collect()}
    assert "Unknown" in cats and "Cat 1" in cats


def test_pages_count_whatever_their_urls_end_in(spark, tmp_path):
    start = "https://other.test/all.html"
    item = product(1)
    listing = listing_html([item]).replace("item-1/index.html", "book-1.htm")
    at = dt.datetime(2026, 5, 5, 2, 0, tzinfo=dt.timezone.utc)
    pages = [(1, 1, start, DAY1, at, 200, listing), (2, 1, "https://other.test/book-1.htm", DAY1, at, 200, detail_html(item))]
    folder = write_tables(spark, str(tmp_path), catalog_sites=[(1, start, 1)], crawled_pages=pages)
    got = crawl.web_extract(spark, folder).collect()
    assert [(r["upc"], r["category"], r["price_incl_tax_gbp"]) for r in got] == [("u1", "Cat 1", round(item["price"] + 0.01, 2))]
    assert crawl.web_extract_quarantine(spark, folder).count() == 0
    assert crawl.parse_listing_pages(spark, folder).count() == 0


def test_a_search_round_sends_no_pages_through_the_driver(spark):
    # Made-up links: a leads to b and back to itself, b was not reached yet.
    edges = spark.createDataFrame([("a", "b", 1), ("a", "a", 1), ("b", "c", 1)], "src string, dst string, crawl_date int")
    reached = spark.createDataFrame([("a", 1)], "url string, crawl_date int")
    step = crawl.next_pages(reached, edges, reached)
    assert [tuple(r) for r in step.collect()] == [("b", 1)]
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
