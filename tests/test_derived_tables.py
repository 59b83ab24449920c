"""Publisher repair, title catalogue, price index and page content store against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliolake.plans import crawl
from foliolake.plans.content_store import ContentStore, store_page_contents
from foliolake.plans.lookup_repair import repair_publisher_facts
from foliolake.plans.price_index import index_prices
from foliolake.plans.strict_landing import load_sound_files
from foliolake.plans.titles import join_titles
from foliolake.plans.upsert import CuratedBooksStore
from foliolake.schemas import CURATED
from tests.tables import write_tables
from tests.test_crawl import BASE, DAY1, DAY2, detail_html, listing_html, product

DAY3 = DAY2 + dt.timedelta(days=1)


def test_publisher_facts_are_settled_by_majority(spark):
    pick = random.Random(2)
    names = ["Oak", "OAK", " oak\u00a0", "Straße", "STRASSE", "", None, "Elm"]
    facts = [(pick.choice(names), pick.choice(["FR", "DE", "unknown", " ", None, "AT"]), pick.choice(["fr", "FR", "de", "UNKNOWN", None])) for _ in range(60)]
    facts += facts[:20]
    books = [("1", n) for n in [*names, "Only here"]]
    fold = lambda name: name.strip().casefold()

    def settled(name, column):
        rows = {r for r in facts if r[0] is not None and fold(r[0]) == fold(name)}
        votes = Counter((r[column] or "").upper() if column == 2 else r[column] for r in rows if (r[column] or "").strip() and r[column].lower() != "unknown")
        return min(votes, key=lambda v: (-votes[v], v)) if votes else "Unknown"

    want = {(n, settled(n, 1), settled(n, 2)) for n in {*names, "Only here"} - {None}}
    got = repair_publisher_facts(
        spark.createDataFrame(books, "isbn string, publisher string"),
        spark.createDataFrame(facts, "publisher string, publisher_country string, language string"),
    ).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_titles_gather_editions_and_offers(spark):
    books = [("1", "The  Cat!", "A", 1990), ("2", "the cat", "A", None), ("3", "THE-CAT", None, 2001), (None, "The cat", "B", 1), ("4", "...", "A", 5), ("5", None, "A", 5), ("6", "Dog", None, None)]
    offers = [("u2", "The Cat", 5.0), ("u1", "the cat", 5.0), ("u0", "The cat?", None), ("u5", "Ｏwl", None), ("u6", None, 1.0)]
    got = join_titles(
        spark.createDataFrame(books, "isbn string, title string, author string, year int"),
        spark.createDataFrame(offers, "upc string, title string, price_gbp double"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("dog", 1, 0, None, None, 0, None, None), ("owl", 0, 0, None, None, 1, None, None), ("the cat", 3, 1, 1990, 2001, 3, 5.0, "u1"),
    ]


def dense_index(prices, days):
    """All product and day levels at once by a general solver; the first day is the base."""
    upcs = sorted({u for u, _, _ in prices})
    a, y = np.zeros((len(prices), len(upcs) + len(days))), np.log([p for *_, p in prices])
    for row, (upc, day, _) in zip(a, prices, strict=True):
        row[upcs.index(upc)] = row[len(upcs) + days.index(day)] = 1
    levels = np.linalg.lstsq(a, y, rcond=None)[0][len(upcs) :]
    return 100 * np.exp(levels - levels[0])


def test_price_index_is_the_least_squares_fit(spark):
    pick = random.Random(8)
    days = [DAY1 + dt.timedelta(days=i) for i in range(7)]
    prices = [(f"u{k}", day, 10 * pick.random() + k + 1) for k in range(12) for day in days[:5] if pick.random() < 0.6]
    prices += [("u0", days[0], 4.0)] if ("u0", days[0]) not in {p[:2] for p in prices} else []
    apart = [("x", days[5], 3.0), ("x", days[6], 4.0)]
    odd = [("y", days[0], None), ("y", days[1], 0.0), ("z", days[2], float("inf")), ("z", days[3], float("nan"))]
    schema = "upc string, ingestion_date date, avg_price double"
    got = {r.ingestion_date: r for r in index_prices(spark.createDataFrame(prices + apart + odd, schema)).collect()}
    assert [got[d].price_index for d in days[:5]] == pytest.approx(dense_index(prices, days[:5]).tolist(), rel=1e-9)
    assert (got[days[5]].price_index, got[days[6]].price_index) == (None, None)
    assert {d: r.products for d, r in got.items()} == Counter(day for _, day, _ in prices + apart)
    assert index_prices(spark.createDataFrame(odd, schema)).count() == 0


def test_only_new_page_content_is_parsed(spark, tmp_path):
    at = dt.datetime(2026, 5, 5, 2, tzinfo=dt.timezone.utc)
    bad = "<table class='table table-striped'><tr><td>x</td></tr><tr><th>a</th><td>b</td></tr><tr></tr></table>"
    url = "https://shop.test/catalogue/item-{}/index.html"
    pages = [(BASE, DAY1, listing_html([product(1)])), *((url.format(k), day, detail_html(product(k))) for k in range(1, 9) for day in (DAY1, DAY2, DAY3))]
    pages += [(url.format(20), DAY1, detail_html(product(1))), (url.format(9), DAY2, bad), (url.format(10), DAY2, None)]
    rows = [(i, 1, u, day, at, 200, html) for i, (u, day, html) in enumerate(pages)]
    folder = write_tables(spark, str(tmp_path), catalog_sites=[(1, BASE, 1)], crawled_pages=rows)
    whole, store = crawl.Crawl.read(spark, folder), ContentStore(spark, f"{tmp_path}/store")
    assert store.contents().count() == 0
    store_page_contents(whole.of_day(DAY1), store)  # a run that stopped after the first day
    store_page_contents(whole, store)
    found = {r.content_hash: r for r in store.contents().collect()}
    assert {r.crawl_date: r.parsed for r in store.parsed_per_day().collect()} == {DAY1: 8, DAY2: 1, DAY3: 0}
    assert (len(found), sum(r.pages for r in found.values())) == (9, 26)
    assert [r.attributes for r in found.values() if r.first_crawl_date == DAY2] == [None]
    categories = Counter(r.category for r in crawl.breadcrumb_category(spark, folder).collect())
    assert sum((Counter({r.category: r.pages}) for r in found.values()), Counter()) == categories
    store.add_day(whole.usable_pages.where(f"crawl_date = '{DAY2}' and url like '%/index.html'"), DAY2)
    assert {r.content_hash: r for r in store.contents().collect()} == found
    assert [(r.url, r.bad_rows) for r in crawl.product_table_quarantine(spark, folder).collect()] == [(url.format(9), 2)]


def test_files_load_whole_or_not_at_all(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 5, 5, hour, tzinfo=dt.timezone.utc)
    good, bad = '{"title":"%s","ingestion_date":"2026-05-05"}', '{"title":'
    lines = [
        ("a", 1, at(1), good % "a1"), ("a", 2, at(1), " "), ("a", 1, at(2), good % "a2"), ("a", 2, at(2), bad), ("a", 2, at(2), bad), ("a", 3, at(2), "[1]"),
        ("b", 1, at(1), bad), ("b", 1, at(3), good % "b1"), ("b", 2, at(3), good % "b2"), ("b", 2, at(3), good % "b2"),
        ("c", 1, at(1), "7"), ("d", 1, at(1), ""),
    ]
    frame = spark.createDataFrame(lines, "source_file string, line_no bigint, landed_at timestamp, value string")
    hour = lambda t: t and t.astimezone(dt.timezone.utc).hour
    report = {r.source_file: (hour(r.accepted_at), r.records, r.refused, r.faulty_lines) for r in load_sound_files(frame, f"{tmp_path}/t", f"{tmp_path}/q").collect()}
    assert report == {"a": (1, 1, 1, 2), "b": (3, 2, 1, 0), "c": (None, 0, 1, 1), "d": (1, 0, 0, 0)}
    assert sorted(r.title for r in spark.read.parquet(f"{tmp_path}/t").collect()) == ["a1", "b1", "b2"]
    assert sorted((r.source_file, hour(r.landed_at), r.line_no) for r in spark.read.parquet(f"{tmp_path}/q").collect()) == [("a", 2, 2), ("a", 2, 3), ("b", 1, 1), ("c", 1, 1)]


def test_merge_rewrites_only_touched_buckets_and_survives_a_stop(spark, tmp_path):
    row = lambda isbn, title, day: tuple({"isbn": isbn, "title": title, "ingestion_date": day}.get(c) for c in CURATED.fieldNames())
    frame = lambda *rows: spark.createDataFrame([row(*r) for r in rows], CURATED)
    titles = lambda: {(r.isbn, r.title) for r in store.current().collect()}
    store = CuratedBooksStore(spark, str(tmp_path), buckets=16)
    store.initialise(frame(*[(str(i), "old", DAY1) for i in range(50)], (None, "old", DAY1)), DAY1)
    changed = frame(("7", "new", DAY2), (None, "new", DAY2), ("x", "new", DAY2))
    # A merge that stopped before it was logged leaves versions that don't count.
    frame(("7", "half", DAY2)).withColumn("bucket", F.lit(3)).write.partitionBy("bucket").parquet(f"{tmp_path}/versions/day={DAY2}")
    assert titles() == {(str(i), "old") for i in range(50)} | {(None, "old")}
    want = {(str(i), "new" if i == 7 else "old") for i in range(50)} | {(None, "new"), ("x", "new")}
    for _ in range(2):
        store.merge_day(changed, DAY2)
        assert titles() == want and store.current().count() == 52
    assert 1 <= len(glob.glob(f"{tmp_path}/versions/day={DAY2}/bucket=*")) <= 3
    store.merge_day(frame(), DAY3)
    assert titles() == want and store.merged_days() == [DAY1, DAY2, DAY3]


def test_pagination_depth_counts_pages_beyond_the_plan(spark, tmp_path):
    at, shop = dt.datetime(2026, 5, 5, 2, tzinfo=dt.timezone.utc), "https://b.test/page-1.html?from=page-1.html"
    urls = [(BASE, 200), (BASE.replace("-1", "-12"), 200), (BASE.replace("-1", "-13"), 404), (BASE.replace("-1", "-014"), 200), ("https://one.test/all", 200)]
    urls += [(shop.replace("page-1", "page-3"), 200), (shop.replace("page-1", "page-4", 1), 200)]
    rows = [(i, 1, u, DAY1, at, status, None) for i, (u, status) in enumerate(urls)] + [(99, 1, "https://x.test/", DAY2, at, 200, None)]
    sites = [(1, BASE, 5), (2, "https://one.test/all", 1), (3, shop, 9)]
    folder = write_tables(spark, str(tmp_path), catalog_sites=sites, crawled_pages=rows)
    got = {(r.site_id, r.crawl_date): (r.max_pages, r.last_page, r.spare_pages) for r in crawl.crawl_pagination_depth(spark, folder).collect()}
    assert got == {(1, DAY1): (5, 12, -7), (2, DAY1): (1, 1, 0), (3, DAY1): (9, 3, 6), (1, DAY2): (5, 0, 5), (2, DAY2): (1, 0, 1), (3, DAY2): (9, 0, 9)}
