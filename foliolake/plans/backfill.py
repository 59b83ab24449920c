"""Catching up missed days: one release of both curated tables per run date.

A release holds what the daily run would have published on that day. It has a
folder of its own, and the list of its object keys and sizes is written last:
a release counts as finished once it is listed, so a stop halfway leaves all
finished ones readable, and a restart builds only what is missing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.operators.json_lines import parse_lines, records
from foliolake.plans.books import curate_books_with_facts, isbn_facts
from foliolake.plans.crawl import Crawl
from foliolake.plans.pipeline import partition_report, publish_target, published_keys, read_published
from foliolake.plans.web import project_web_curated
from foliolake.schemas import WEB_RECORD
from foliolake.sinks.files import write_curated
from foliolake.workspace import cut_lineage, new_work_dir, read_table

DATASETS = ("books_curated", "web_catalog_curated")
LANDING = ["source_file", "landed_at"]


class Releases:
    """Published releases under ``store_root/bucket/prefix``, one folder per run date."""

    def __init__(self, spark: SparkSession, store_root: str, bucket: str = "lakehouse", prefix: str = "curated") -> None:
        self.spark = spark
        self.root = publish_target(store_root, bucket, prefix, "releases")
        self.lists = publish_target(store_root, bucket, prefix, "release_keys")

    def targets(self, run_date: dt.date) -> dict[str, str]:
        return {name: f"{self.root}/{run_date}/{name}" for name in DATASETS}

    def finished(self) -> set[dt.date]:
        """Run dates whose keys are listed."""
        try:
            listed = self.spark.read.schema("run_date date").json(f"{self.lists}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {row["run_date"] for row in listed.distinct().collect()}

    def publish(self, run_date: dt.date, tables: dict[str, DataFrame]) -> None:
        """Write a release, then the list of its keys, which is one file and so appears at once."""
        keys = []
        for name, target in self.targets(run_date).items():
            write_curated(tables[name], target)
            keys.append(published_keys(self.spark, target).select(F.lit(name).alias("dataset"), "key", "length"))
        listed = reduce(DataFrame.unionByName, keys).withColumn("run_date", F.lit(run_date))
        listed.coalesce(1).write.mode("overwrite").json(f"{self.lists}/{run_date}")

    def report(self, run_date: dt.date) -> DataFrame:
        """Rows per dataset and ingestion_date of one release."""
        rows = partition_report(read_published(self.spark, self.targets(run_date)))
        return rows.select(F.lit(run_date).alias("run_date"), "dataset", "ingestion_date", "rows")


def known_by(landings: DataFrame, run_date: dt.date) -> DataFrame:
    """Each file's latest landing before the end of the run date (UTC)."""
    end = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    earlier = landings.where(F.unix_micros("landed_at") < int(end.timestamp()) * 1_000_000)
    return earlier.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def backfill(spark: SparkSession, tables_dir: str, releases: Releases) -> list[dt.date]:
    """Publish the release of every snapshot day that has none yet; return the days built.

    Lines and pages are parsed once for all days. The SQL lookup is used as it is today.
    """
    raw = read_table(spark, tables_dir, "books_raw")
    days = {row[0] for row in raw.select("ingestion_date").where("ingestion_date IS NOT NULL").distinct().collect()}
    missing = sorted(days - releases.finished())
    if not missing:
        return []
    facts = cut_lineage(isbn_facts(read_table(spark, tables_dir, "books_metadata"), read_table(spark, tables_dir, "publisher_metadata")))
    lines = read_table(spark, tables_dir, "web_bronze_lines")
    landings = cut_lineage(lines.select(*LANDING).distinct())
    landed = cut_lineage(records(parse_lines(lines.dropDuplicates([*LANDING, "line_no"])), WEB_RECORD, keep=tuple(LANDING)))
    crawled = cut_lineage(Crawl.read(spark, tables_dir).parsed().extracted.select(*WEB_RECORD.fieldNames()))
    for day in missing:
        web = landed.join(known_by(landings, day), LANDING, "left_semi").drop(*LANDING)
        web = web.unionByName(crawled.where(F.col("ingestion_date") <= F.lit(day)))
        releases.publish(day, {
            "books_curated": curate_books_with_facts(raw, facts, run_date=day, as_of=day),
            "web_catalog_curated": project_web_curated(web),
        })
    return missing


def catalog_backfill(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build what is missing and report the rows of all releases by run date, dataset and ingestion_date."""
    releases = Releases(spark, store_root or new_work_dir(spark, "object-store"))
    backfill(spark, tables_dir, releases)
    return reduce(DataFrame.unionByName, [releases.report(day) for day in sorted(releases.finished())])
