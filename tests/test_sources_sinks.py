"""Sources and sinks: exact round trips, day replacement and partition names."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from foliolake.sources.files import read_bronze_csv, read_bronze_json_lines
from foliolake.sources.sql import StoredSource
from foliolake.workspace import few_listing_tasks

COLS = ["isbn", "book_title", "publisher"]
# Made-up rows with quotes, commas, newlines, spaces, NULLs, '' and leading zeros.
ROWS = [
    ("0001234567", ' Title, "quoted"\nsecond line ', "NA"),
    ("123456789X", "Éclair", None),
    (None, "", "  spaced  "),
]
D1, D2 = dt.date(2026, 5, 6), dt.date(2026, 5, 7)


def test_missing_input_fails(spark, work_dir):
    try:
        read_bronze_csv(spark, work_dir, "nothing_here", COLS).collect()
    except Exception as exc:
        assert "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)
    else:
        raise AssertionError("a missing input must fail")


def test_json_lines_of_split_files_are_numbered_in_order(spark, work_dir):
    os.makedirs(f"{work_dir}/books_web/day=1")
    written = {}
    for name, count in (("a.json", 5000), ("b.json", 3)):
        written[name] = [f'{{"n":{i}}}' if i % 7 else "" for i in range(1, count + 1)]
        with open(f"{work_dir}/books_web/day=1/{name}", "w") as out:
            out.write("\n".join(written[name]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_bronze_json_lines(spark, work_dir, "books_web").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, expected in written.items():
        got = sorted((r["line_no"], r["value"]) for r in lines if r["source_file"].endswith(name))
        assert got == list(enumerate(expected, start=1))


def test_folders_are_listed_in_few_tasks(spark, work_dir):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.range(50).select("id", F.col("id").alias("k")).write.partitionBy("k").parquet(f"{work_dir}/t")
    with few_listing_tasks(spark):
        assert int(spark.conf.get(setting)) <= 4 * spark.sparkContext.defaultParallelism
        back = spark.read.parquet(f"{work_dir}/t")
    assert (back.count(), spark.conf.get(setting)) == (50, before)


def test_stored_source_joins_and_replaces(spark, work_dir):
    source = StoredSource(work_dir)
    meta = spark.createDataFrame([(str(i), "P" if i % 2 else None) for i in range(100)] + [(None, "P")], "isbn string, publisher string")
    pubs = spark.createDataFrame([("P", "FR", "fr"), ("P", "BE", None), (None, "DE", "de")], "publisher string, publisher_country string, language string")
    source.replace_table(meta, "books_metadata")
    source.replace_table(pubs, "publisher_metadata")
    got = source.lookup_rows(spark).collect()
    assert len(got) == 50 * 2 + 50 + 2
    assert {r["publisher_country"] for r in got if r["publisher"] is None} == {None}
    source.replace_table(pubs.limit(1), "publisher_metadata")
    assert source.read_table(spark, "publisher_metadata", "publisher string, publisher_country string, language string").count() == 1


#: Made-up values that CSV readers often change.
HARD = ['0012', 'a "quoted", part', "back\\slash\\", "two\nlines\r\nthree", "  spaced ", "Éclair 東", "NA", "", None, '"', "\\\""]
