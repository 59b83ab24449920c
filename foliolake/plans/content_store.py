"""Parsed fields of detail pages, kept under a hash of each page's content.

Most pages are the same from one crawl day to the next. A day's pages are
hashed where they are scanned, and only content that no earlier day had is
parsed. The store has two tables:

* ``bodies/first_crawl_date=<day>``: (content_hash, category, description,
  attributes) of the content that the day brought;
* ``pages/crawl_date=<day>``: (content_hash, pages), how many of the day's
  pages have it. It is written last, so a day that is listed there is done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.operators.html_extract import extract_detail_fields
from foliolake.plans.crawl import DETAIL_URL, Crawl
from foliolake.workspace import new_work_dir

ATTRIBUTES = "array<struct<attribute:string,value:string>>"
BODIES = f"content_hash string, category string, description string, attributes {ATTRIBUTES}, first_crawl_date date"
PAGES = "content_hash string, pages bigint, crawl_date date"


class ContentStore:
    """A store of parsed page content under one folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    @property
    def bodies(self) -> DataFrame:
        return self._read("bodies", BODIES)

    @property
    def days(self) -> set[dt.date]:
        """The crawl days that are stored whole."""
        return {r[0] for r in self._read("pages", PAGES).select("crawl_date").distinct().collect()}

    def add_day(self, pages: DataFrame, day: dt.date) -> None:
        """Store one crawl day's pages (page_id, url, html). Days go in order; taking one again changes nothing."""
        hashed = pages.select("page_id", "url", "html", F.sha2("html", 256).alias("content_hash"))
        counts = hashed.groupBy("content_hash").agg(F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("page_id"))
        known = self.bodies.where(F.col("first_crawl_date") < F.lit(day)).select("content_hash")
        new = counts.join(known, "content_hash", "left_anti").select("page_id", "content_hash")
        fields = extract_detail_fields(hashed.join(new.select("page_id"), "page_id", "left_semi")).join(new, "page_id")
        attributes = F.when(F.col("table_error").isNull(), F.array_sort("attributes")).alias("attributes")
        parsed = fields.select("content_hash", "category", "description", attributes)
        parsed.write.mode("overwrite").parquet(f"{self.root}/bodies/first_crawl_date={day.isoformat()}")
        counts.select("content_hash", "pages").write.mode("overwrite").parquet(f"{self.root}/pages/crawl_date={day.isoformat()}")

    def contents(self) -> DataFrame:
        """One row per distinct page content: its first day, how many pages had it, and its fields."""
        counts = self._read("pages", PAGES).groupBy("content_hash").agg(F.sum("pages").alias("pages"))
        columns = ["content_hash", "first_crawl_date", "pages", "category", "description", "attributes"]
        return self.bodies.join(counts, "content_hash").select(*columns)

    def parsed_per_day(self) -> DataFrame:
        """(crawl_date, parsed): how many contents each day had to parse."""
        new = self.bodies.groupBy(F.col("first_crawl_date").alias("crawl_date")).agg(F.count(F.lit(1)).alias("parsed"))
        days = self._read("pages", PAGES).select("crawl_date").distinct()
        return days.join(new, "crawl_date", "left").select("crawl_date", F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"))


def store_page_contents(crawl: Crawl, store: ContentStore) -> None:
    """Bring the store up to date with the detail pages of a crawl, from the first day that it lacks."""
    done = store.days
    pages = crawl.usable_pages.where(F.col("url").rlike(DETAIL_URL))
    for day in crawl.crawl_days:
        if day not in done:
            store.add_day(pages.where(F.col("crawl_date") == F.lit(day)), day)


def page_content_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every distinct detail page content of the stored crawl, parsed once."""
    store = ContentStore(spark, root or new_work_dir(spark, "page-contents"))
    store_page_contents(Crawl.read(spark, tables_dir), store)
    return store.contents()
