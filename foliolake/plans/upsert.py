"""Keep the curated books table current by merging each snapshot day by ISBN.

The table is split into buckets by hashed ISBN. Merging a day rewrites only the
buckets that hold one of its ISBNs, as ``versions/day=<day>/bucket=<n>``, and
then logs the day with these buckets. The current table is the latest logged
version of every bucket.

A stop at any point leaves either the old state or versions whose day is not
yet logged. A restart merges that day again into the state before it and
overwrites them, so stopping, restarting or merging a day twice gives the same
rows. Only bucket numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foliolake.plans.books import (
    clean_rows,
    curate_books,
    enrich_and_project,
    isbn_facts,
    max_year_for,
    one_row_per_isbn,
    resolve_run_date,
)
from foliolake.schemas import CURATED
from foliolake.workspace import as_date, cut_lineage, new_work_dir, read_table


STORED = T.StructType([*CURATED.fields, T.StructField("day", T.DateType()), T.StructField("bucket", T.IntegerType())])
#: Logged for a day that touched no bucket.
NO_BUCKET = -1


class CuratedBooksStore:
    """A curated books table kept current by daily merges, under ``root``.

    ``buckets`` is fixed when the table is first stored. Take about as many as
    make each bucket one file of ordinary size.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _logged(self) -> list[tuple[dt.date, int]]:
        """(day, bucket) for every version of a bucket that counts."""
        try:
            log = self.spark.read.schema("bucket int, day date").parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [(r.day, r.bucket) for r in log.collect()]

    def merged_days(self) -> list[dt.date]:
        """Days merged so far, oldest first."""
        return sorted({day for day, _ in self._logged()})

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("isbn"), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame, day: dt.date, touched: list[int]) -> None:
        versions = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static")
        versions.partitionBy("bucket").parquet(f"{self.root}/versions/day={day.isoformat()}")
        log = self.spark.createDataFrame([(b,) for b in touched or [NO_BUCKET]], "bucket int")
        log.write.mode("overwrite").parquet(f"{self.root}/log/day={day.isoformat()}")

    def _state(self, before: dt.date | None = None) -> DataFrame:
        """The latest version of every bucket, with its number, counting days before ``before`` only."""
        latest: dict[int, dt.date] = {}
        for day, bucket in sorted(self._logged()):
            if bucket != NO_BUCKET and (before is None or day < before):
                latest[bucket] = day
        chosen = F.lit(False)
        for day in set(latest.values()):
            chosen |= (F.col("day") == F.lit(day)) & F.col("bucket").isin([b for b, d in latest.items() if d == day])
        if not latest:
            return self.spark.createDataFrame([], STORED).drop("day")
        return self.spark.read.schema(STORED).parquet(f"{self.root}/versions").where(chosen).drop("day")

    def current(self) -> DataFrame:
        if not self._logged():
            raise RuntimeError(f"no curated books stored under {self.root}")
        return self._state().drop("bucket")

    def initialise(self, table: DataFrame, as_of: dt.date) -> None:
        """Store ``table`` as the state after ``as_of`` (skipped when already stored)."""
        if as_of not in self.merged_days():
            self._write(self._in_buckets(table), as_of, list(range(self.buckets)))

    def merge_day(self, day_rows: DataFrame, day: dt.date) -> None:
        """Replace the stored rows of the ISBNs in ``day_rows`` by those rows; log the day."""
        if not any(d < day for d in self.merged_days()):
            raise RuntimeError("initialise the store before merging days")
        new = cut_lineage(self._in_buckets(day_rows))
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        old = self._state(before=day).where(F.col("bucket").isin(touched))
        keys = new.select(F.col("isbn").alias("_isbn")).distinct()
        kept = old.join(keys, old["isbn"].eqNullSafe(keys["_isbn"]), "left_anti")
        self._write(kept.unionByName(new), day, touched)


def day_rows(raw: DataFrame, facts: DataFrame, day: dt.date, run_date: dt.date) -> DataFrame:
    """That day's curated row per ISBN (the curated tie rule among the day's rows)."""
    rows = clean_rows(raw.where(F.col("ingestion_date") == F.lit(day)), max_year_for(run_date))
    return enrich_and_project(one_row_per_isbn(rows), facts)


def upsert_books(
    spark: SparkSession,
    raw: DataFrame,
    books_metadata: DataFrame,
    publisher_metadata: DataFrame,
    store_root: str,
    initial_as_of: dt.date,
    run_date: dt.date,
    stop_after: dt.date | None = None,
) -> CuratedBooksStore:
    """Initialise (if needed) and merge every later snapshot day not yet merged, in order."""
    store = CuratedBooksStore(spark, store_root)
    facts = isbn_facts(books_metadata, publisher_metadata)
    store.initialise(curate_books(raw, books_metadata, publisher_metadata, run_date, as_of=initial_as_of), initial_as_of)
    days = sorted(r[0] for r in raw.where(F.col("ingestion_date") > F.lit(initial_as_of)).select("ingestion_date").distinct().collect())
    done = set(store.merged_days())
    for day in days:
        if stop_after is not None and day > stop_after:
            break
        if day in done:
            continue
        store.merge_day(day_rows(raw, facts, day, run_date), day)
    return store


def books_curated_upsert(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    initial_as_of: str | dt.date = "2026-05-04",
    run_date=None,
) -> DataFrame:
    """The stored curated books after merging every snapshot day after ``initial_as_of``."""
    raw = read_table(spark, tables_dir, "books_raw")
    store = upsert_books(
        spark,
        raw,
        read_table(spark, tables_dir, "books_metadata"),
        read_table(spark, tables_dir, "publisher_metadata"),
        store_root or new_work_dir(spark, "books-store"),
        as_date(initial_as_of),
        resolve_run_date(raw, run_date),
    )
    return store.current()
