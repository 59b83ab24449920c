"""Sales estimates, the search index, price alerts and release backfill against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foliolake.plans.backfill import Releases, backfill
from foliolake.plans.books import books_curated_as_of
from foliolake.plans.sales import estimate_sales
from foliolake.plans.search import search, store_index, weigh_words
from foliolake.plans.web import web_catalog_curated
from foliolake.schemas import WEB_BRONZE_LINES
from foliolake.streaming.price_alerts import price_alerts, run_price_alerts
from tests.tables import write_tables

DAY = dt.date(2026, 5, 1)
UTC = dt.timezone.utc


def test_sales_follow_the_stock(spark):
    pick = random.Random(4)
    rows = [
        (pick.choice(["a", "b", "A", "", None]), pick.choice([DAY + dt.timedelta(days=pick.randrange(9)), None]), pick.choice([None, 0, 3, 8, 20]), pick.choice([None, 2.5, 4.0]))
        for _ in range(150)
    ]
    rows += rows[:30]
    got = estimate_sales(spark.createDataFrame(rows, "upc string, ingestion_date date, availability_count int, price_gbp double"))
    want = []
    for upc in ("a", "b", "A"):
        before = None
        for day in sorted({r[1] for r in rows if r[0] == upc and r[1] and r[2] is not None}):
            same = [r for r in rows if r[:2] == (upc, day) and r[2] is not None]
            stock, price = min(r[2] for r in same), min((r[3] for r in same if r[3] is not None), default=None)
            sold = max((stock if before is None else before) - stock, 0)
            restocked = max(stock - (stock if before is None else before), 0)
            want.append((upc, day, stock, sold, restocked, None if price is None else sold * price))
            before = stock
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_index_weighs_words_by_rarity_and_length(spark, work_dir):
    texts = {"1": ("The Cat", None, "the cat sat; THE END"), "2": ("Dog", "Cat Ｏwl", None), "3": (None, None, None), "4": ("...", "", "!"), "5": ("Straße", "the", "dog dog")}
    records = spark.createDataFrame([("web", key, *t) for key, t in texts.items()], "record_source string, record_key string, title string, author string, description string")
    index = store_index(weigh_words(records), f"{work_dir}/index")
    words = {"1": "the cat the cat sat the end".split(), "2": "dog cat owl".split(), "5": "strasse the dog dog".split()}
    mean = sum(map(len, words.values())) / 3
    want = {}
    for key, own in words.items():
        for word, n in Counter(own).items():
            d = sum(word in other for other in words.values())
            want[word, key] = math.log(1 + (3 - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(own) / mean))
    rows = index.collect()
    assert len(rows) == len(want) and {(r.word, r.record_key): r.weight for r in rows} == pytest.approx(want)
    found = search(index, "DOG, strasse?")
    assert [r.record_key for r in found.collect()] == ["5", "2"]
    assert search(index, "...").count() == 0


def _landing(minute: int, lines: list[str]) -> list[tuple]:
    landed = dt.datetime(2026, 5, 1, 8, minute, tzinfo=UTC)
    return [(f"file-{minute % 7}", i, landed, line) for i, line in enumerate(lines, 1)]


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_price_alerts_do_not_depend_on_batches(spark, work_dir, files_per_batch):
    pick = random.Random(5)
    record = lambda: json.dumps({"upc": pick.choice(["a", "b", "c", "", None]), "price_gbp": pick.choice([9.5, 8, 7.25, 6, 5, 0, -1, None, "x"])})
    landings = [_landing(m, [record() for _ in range(3)] + ["{broken", ""]) for m in range(8)]
    landings.append([(f, n, dt.datetime(2026, 5, 1, 9, tzinfo=UTC), v) for f, n, _, v in landings[2]])  # lands again
    lows, want = {}, []
    for rows in landings:
        offers: dict[str, float] = {}
        for _, _, landed, line in rows:
            value = json.loads(line) if line.startswith("{\"") else {}
            if value.get("upc") and isinstance(value["price_gbp"], (int, float)) and value["price_gbp"] > 0:
                offers[value["upc"]] = min(offers.get(value["upc"], math.inf), value["price_gbp"])
        for upc, price in offers.items():
            if price < lows.get(upc, -1):
                want.append((upc, rows[0][2].timestamp(), price, lows[upc]))
            lows[upc] = min(price, lows.get(upc, math.inf))
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, WEB_BRONZE_LINES).coalesce(1).write.parquet(f"{work_dir}/landing/{i:02}")
        if i in (4, len(landings) - 1):  # stopped in between and started again
            run_price_alerts(spark, f"{work_dir}/landing/*/*.parquet", f"{work_dir}/state", files_per_batch)
    got = price_alerts(spark, f"{work_dir}/state").select("upc", F.unix_seconds("landed_at").cast("double"), "price_gbp", "previous_low")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_backfill_builds_only_missing_releases(spark, small_dir, work_dir):
    releases = Releases(spark, f"{work_dir}/store")
    days = backfill(spark, small_dir, releases)
    assert set(days) == releases.finished() and len(days) > 2
    assert backfill(spark, small_dir, releases) == []
    middle, last = days[len(days) // 2], days[-1]
    rows = lambda day, name: spark.read.parquet(releases.targets(day)[name])
    as_of = books_curated_as_of(spark, small_dir, as_of=middle)
    assert rows(middle, "books_curated").select(as_of.columns).exceptAll(as_of).count() == 0
    assert rows(middle, "books_curated").count() == as_of.count()
    web = web_catalog_curated(spark, small_dir)
    assert web.exceptAll(rows(last, "web_catalog_curated").select(web.columns)).count() == 0
    # A run that stopped before the keys of one day were listed.
    before = sorted(map(tuple, releases.report(middle).collect()), key=str)
    shutil.rmtree(f"{work_dir}/store/lakehouse/curated/release_keys/{middle}")
    assert backfill(spark, small_dir, releases) == [middle]
    assert sorted(map(tuple, releases.report(middle).collect()), key=str) == before


def test_a_release_knows_only_what_had_landed(spark, work_dir):
    line = lambda title: json.dumps({"title": title, "upc": "u", "ingestion_date": "2026-05-01"})
    at = lambda day, hour: dt.datetime(2026, 5, day, hour, tzinfo=UTC)
    book = lambda day: ("0000000001", "T", "A", "1990", "P", None, None, None, dt.date(2026, 5, day))
    tables = write_tables(
        spark, work_dir, books_raw=[book(1), book(2)], books_metadata=[], publisher_metadata=[], catalog_sites=[], crawled_pages=[],
        web_bronze_lines=[("f", 1, at(1, 23), line("first")), ("f", 1, at(2, 0), line("second")), ("f", 1, at(3, 0), line("third"))],
    )
    releases = Releases(spark, f"{work_dir}/store")
    assert backfill(spark, tables, releases) == [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    titles = [spark.read.parquet(releases.targets(dt.date(2026, 5, d))["web_catalog_curated"]).first()["title"] for d in (1, 2)]
    assert titles == ["first", "second"]
