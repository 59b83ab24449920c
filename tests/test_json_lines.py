"""Bronze JSON lines: parsing, quarantine and projection, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from foliolake.plans import web
from tests.tables import write_tables

T1 = dt.datetime(2026, 4, 8, 3, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 4, 10, 3, 0, tzinfo=dt.timezone.utc)
GOOD = '{"title": "Caf\\u00e9", "price_gbp": 10.5, "rating": "Two", "availability": "In stock (3 available)", "availability_count": 3, "category": "Poetry", "upc": "u1", "num_reviews": "4", "ingestion_date": "2026-04-08", "currency": "GBP"}'
OLD = '{"title": "Old", "price_gbp": 7, "rating": "One", "availability_count": null, "num_reviews": 2.9, "ingestion_date": "2026-04-07"}'
WRONG_TYPES = '{"title": 12, "price_gbp": "9.99", "availability_count": "3.5", "ingestion_date": "not a date"}'
LINES = [
    ("a.jsonl", 1, T1, GOOD),
    ("a.jsonl", 2, T1, OLD),
    ("a.jsonl", 3, T1, ""),
    ("a.jsonl", 4, T1, "   "),
    ("a.jsonl", 5, T1, '{"title": "Trunc'),
    ("a.jsonl", 6, T1, "[1, 2]"),
    ("a.jsonl", 7, T1, "42"),
    ("a.jsonl", 8, T1, '{"title": "x"} junk'),
    ("a.jsonl", 9, T1, WRONG_TYPES),
    ("a.jsonl", 9, T1, WRONG_TYPES),  # the same stored line twice
    ("b.jsonl", 1, T1, '{"title": "first landing"}'),
    ("b.jsonl", 1, T2, '{"title": "second landing"}'),
]


def _folder(spark, tmp_path):
    return write_tables(spark, str(tmp_path), web_bronze_lines=LINES)


def test_curated_rows(spark, tmp_path):
    rows = {r["title"]: r for r in web.web_catalog_curated(spark, _folder(spark, tmp_path)).collect()}
    assert set(rows) == {"Café", "Old", None, "second landing"}
    good = rows["Café"]
    assert (good["price_gbp"], good["availability_count"], good["num_reviews"], good["upc"]) == (10.5, 3, 4, "u1")
    assert good["ingestion_date"] == dt.date(2026, 4, 8) and good["record_source"] == "web" and good["year"] == 0
    old = rows["Old"]
    assert (old["price_gbp"], old["availability_count"], old["num_reviews"], old["upc"]) == (7.0, None, None, None)
    odd = rows[None]
    assert (odd["price_gbp"], odd["availability_count"], odd["ingestion_date"]) == (None, None, None)


def test_quarantine_lists_each_bad_line_once(spark, tmp_path):
    q = web.bronze_json_quarantine(spark, _folder(spark, tmp_path)).collect()
    assert sorted(r["line_no"] for r in q) == [5, 6, 7, 8]
    assert all(r["reason"] for r in q)
    assert {r["value"] for r in q if r["line_no"] == 8} == {'{"title": "x"} junk'}


def test_lenient_counts(spark, tmp_path):
    rows = {r["title"]: r for r in web.web_counts_filled(spark, _folder(spark, tmp_path)).collect()}
    assert (rows["Old"]["availability_count"], rows["Old"]["num_reviews"]) == (0, 2)
    assert rows[None]["availability_count"] == 3
    assert rows["Café"]["num_reviews"] == 4


def test_a_record_is_exactly_one_object(spark, tmp_path):
    # Lines made up for the test: only the first and the last are whole objects.
    values = ['{"title": "kept"}', '{"title": "x"}]}', '{"title": "x"}}', '{"title": "x"}, {"title": "y"}', '{"title": "early", "title": "late"}']
    folder = write_tables(spark, str(tmp_path), web_bronze_lines=[("c.jsonl", i, T1, v) for i, v in enumerate(values)])
    assert {r["title"] for r in web.web_catalog_curated(spark, folder).collect()} == {"kept", "late"}
    assert {r["line_no"] for r in web.bronze_json_quarantine(spark, folder).collect()} == {1, 2, 3}
