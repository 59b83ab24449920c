"""Incremental jobs: restarting or rerunning gives the batch result, nothing lost or repeated."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from foliolake.plans import crawl, upsert
from foliolake.schemas import CRAWLED_PAGES
from foliolake.streaming import pages_stream, web_stream
from tests.test_crawl import shop

# The made-up shop of the crawl tests is reused as a pytest fixture.
__all__ = ["shop"]


def land(folder: str, seq: int, rows: list[dict], schema: pa.Schema, when: dt.datetime) -> None:
    """Write one arrival file with its modification time set to the arrival time."""
    os.makedirs(f"{folder}/{seq:04d}", exist_ok=True)
    path = f"{folder}/{seq:04d}/part.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (when.timestamp(), when.timestamp()))


LINE_SCHEMA = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()),
                         ("landed_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def web_landings():
    """Made-up landings: file b lands twice; a late record; a malformed line."""
    t = dt.datetime(2026, 4, 10, 3, 0, tzinfo=dt.timezone.utc)
    rec = '{{"title": "{0}", "upc": "{0}", "price_gbp": 1.5, "ingestion_date": "{1}"}}'
    return [
        (t, [("a", 1, rec.format("p1", "2026-04-10")), ("a", 2, rec.format("p2", "2026-04-10")), ("a", 3, '{"bad')]),
        (t + dt.timedelta(days=1), [("b", 1, rec.format("p3", "2026-04-11"))]),
        (t + dt.timedelta(days=4), [("b", 1, rec.format("again", "2026-04-11"))]),
        (t + dt.timedelta(days=5), [("c", 1, rec.format("p4", "2026-04-10"))]),
    ]


def _land_web(folder, items):
    for seq, (when, lines) in items:
        rows = [{"source_file": f, "line_no": n, "landed_at": when, "value": v} for f, n, v in lines]
        land(folder, seq, rows, LINE_SCHEMA, when)


def test_web_stream_restart_equals_single_run(spark, work_dir):
    landings = list(enumerate(web_landings()))
    one = f"{work_dir}/one"
    _land_web(f"{one}/landing", landings)
    web_stream.run_web_stream(spark, f"{one}/landing/*/*.parquet", f"{one}/state", files_per_batch=1)
    two = f"{work_dir}/two"
    _land_web(f"{two}/landing", landings[:2])
    web_stream.run_web_stream(spark, f"{two}/landing/*/*.parquet", f"{two}/state", files_per_batch=1)
    _land_web(f"{two}/landing", landings[2:])
    web_stream.run_web_stream(spark, f"{two}/landing/*/*.parquet", f"{two}/state", files_per_batch=1)
    web_stream.run_web_stream(spark, f"{two}/landing/*/*.parquet", f"{two}/state")  # nothing new
    for root in (one, two):
        titles = sorted(r["title"] for r in web_stream.stream_curated(spark, f"{root}/state").collect())
        assert titles == ["p1", "p2", "p3", "p4"]
        counts = {r["ingestion_date"]: (r["records"], r["late_records"]) for r in web_stream.stream_daily_counts(spark, f"{root}/state").collect()}
        assert counts == {dt.date(2026, 4, 10): (2, 1), dt.date(2026, 4, 11): (1, 0)}
        assert [r["line_no"] for r in web_stream.stream_quarantine(spark, f"{root}/state").collect()] == [3]


def test_web_stream_outputs_share_one_parse(spark, work_dir, monkeypatch):
    _land_web(f"{work_dir}/landing", list(enumerate(web_landings()[:1])))
    plans, write = {}, web_stream._write

    def noted(df, path, *rest):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *rest)

    monkeypatch.setattr(web_stream, "_write", noted)
    web_stream.run_web_stream(spark, f"{work_dir}/landing/*/*.parquet", f"{work_dir}/state")
    assert all("InMemoryTableScan" in plans[name] for name in ("quarantine", "curated", "daily_counts"))


def test_web_stream_writes_few_files_per_day(spark, work_dir):
    """A made-up day of 200 records isn't cut into a file for every shuffle partition."""
    when = dt.datetime(2026, 4, 10, 3, 0, tzinfo=dt.timezone.utc)
    lines = [("a", n, f'{{"title": "p{n}", "upc": "p{n}", "ingestion_date": "2026-04-10"}}') for n in range(200)]
    _land_web(f"{work_dir}/landing", [(0, (when, lines))])
    web_stream.run_web_stream(spark, f"{work_dir}/landing/*/*.parquet", f"{work_dir}/state")
    files = glob.glob(f"{work_dir}/state/curated/batch=0/ingestion_date=2026-04-10/*.parquet")
    assert 1 <= len(files) <= spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert web_stream.stream_curated(spark, f"{work_dir}/state").select("upc").distinct().count() == 200


def test_pages_stream_parses_each_page_once(spark, shop, work_dir, monkeypatch):
    folder, _ = shop
    parse, parsed = crawl.extract_page_fields, []
    monkeypatch.setattr(crawl, "extract_page_fields", lambda pages: parsed.append(pages) or parse(pages))
    monkeypatch.setattr(crawl, "extract_listing_items", None)
    monkeypatch.setattr(crawl, "extract_detail_fields", None)
    sites = spark.read.parquet(f"{folder}/catalog_sites.parquet")
    pages_stream.process_batch(spark.read.parquet(f"{folder}/crawled_pages.parquet"), 0, sites, pages_stream.PagesStreamPaths(work_dir))
    assert len(parsed) == 1


def test_pages_stream_equals_batch_crawl(spark, shop, work_dir):
    folder, _ = shop
    pages = spark.read.parquet(f"{folder}/crawled_pages.parquet").orderBy("fetched_at", "page_id").collect()
    schema = pa.schema([("page_id", pa.int64()), ("site_id", pa.int64()), ("url", pa.string()), ("crawl_date", pa.date32()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("html", pa.string())])
    assert [f.name for f in schema] == CRAWLED_PAGES.fieldNames()
    landing = f"{work_dir}/landing"
    sites = spark.read.parquet(f"{folder}/catalog_sites.parquet")
    state = f"{work_dir}/state"
    chunks = [pages[i:i + 9] for i in range(0, len(pages), 9)]
    middle = len(chunks) // 2
    # A first run over the files present, then a restart after more arrive.
    for seq, chunk in enumerate(chunks[:middle]):
        land(landing, seq, [r.asDict() for r in chunk], schema, chunk[-1]["fetched_at"])
    pages_stream.run_pages_stream(spark, f"{landing}/*/*.parquet", sites, state, files_per_batch=2)
    for seq, chunk in enumerate(chunks[middle:], start=middle):
        land(landing, seq, [r.asDict() for r in chunk], schema, chunk[-1]["fetched_at"])
    pages_stream.run_pages_stream(spark, f"{landing}/*/*.parquet", sites, state, files_per_batch=2)
    got = sorted(map(tuple, pages_stream.stream_records(spark, state).collect()), key=repr)
    want = sorted(map(tuple, crawl.web_extract(spark, folder).collect()), key=repr)
    assert got == want


def test_books_upsert_resumes_and_is_idempotent(spark, mid_dir, work_dir):
    from foliolake.plans.books import books_curated, isbn_facts
    from foliolake.workspace import read_table

    raw = read_table(spark, mid_dir, "books_raw")
    meta = read_table(spark, mid_dir, "books_metadata")
    pubs = read_table(spark, mid_dir, "publisher_metadata")
    run = dt.date(2026, 5, 7)
    start = dt.date(2026, 5, 4)
    store_root = f"{work_dir}/store"
    upsert.upsert_books(spark, raw, meta, pubs, store_root, start, run, stop_after=dt.date(2026, 5, 5))
    store = upsert.upsert_books(spark, raw, meta, pubs, store_root, start, run)
    assert store.merged_days()[-1] == run
    day = upsert.day_rows(raw, isbn_facts(meta, pubs), run, run)
    store.merge_day(day, run)  # merging the last day again changes nothing
    got = sorted(map(tuple, store.current().collect()), key=repr)
    want = sorted(map(tuple, books_curated(spark, mid_dir).collect()), key=repr)
    assert got == want
