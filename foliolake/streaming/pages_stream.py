"""Web records from stored pages as a stream, as fetches arrive.

Fetched pages arrive as files (oldest fetch first). Each micro-batch, via
``foreachBatch``:

1. parses only its new pages, once: listing items and detail fields are
   stored per batch, with the pages' metadata (no HTML);
2. rebuilds the crawl days the batch touched from everything stored so
   far, so a detail page fetched after its listing page, or a retry that
   succeeds later, completes or replaces earlier results;
3. replaces those days' records and quarantine.

Outputs of batch ``n`` are written under ``batch=n`` or replace whole days,
so a batch replayed after a restart gives the same rows: none lost or
repeated. The final records equal the batch two-level crawl over all days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.plans.crawl import Crawl
from foliolake.schemas import CRAWLED_PAGES, WEB_RECORD
from foliolake.workspace import cut_lineage, spread


@dataclass(frozen=True)
class PagesStreamPaths:
    """Folders of one incremental page job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def meta(self) -> str:
        """Page metadata per batch (no HTML)."""
        return f"{self.root}/meta"

    @property
    def listing(self) -> str:
        """Parsed listing items per batch."""
        return f"{self.root}/listing"

    @property
    def detail(self) -> str:
        """Parsed detail fields per batch."""
        return f"{self.root}/detail"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _upto(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(path).where(F.col("batch") <= batch_id).drop("batch")


def process_batch(batch: DataFrame, batch_id: int, sites: DataFrame, paths: PagesStreamPaths) -> None:
    spark = batch.sparkSession
    # Hours differ in fetches, so pages are dealt anew; each is then parsed once for both its items and its fields.
    parsed = Crawl(sites, spread(batch, "page_id")).parsed()
    parsed.pages.select(*CRAWLED_PAGES.fieldNames()).write.mode("overwrite").parquet(f"{paths.meta}/batch={batch_id}")
    parsed.listing_items.write.mode("overwrite").parquet(f"{paths.listing}/batch={batch_id}")
    parsed.detail_fields.write.mode("overwrite").parquet(f"{paths.detail}/batch={batch_id}")

    days = [r[0] for r in spark.read.parquet(f"{paths.meta}/batch={batch_id}").select("crawl_date").distinct().collect()]
    if not days:
        return
    in_days = F.col("crawl_date").isin(days)
    crawl = Crawl(
        sites,
        _upto(spark, paths.meta, batch_id).where(in_days),
        listing_items=_upto(spark, paths.listing, batch_id).where(in_days),
        detail_fields=_upto(spark, paths.detail, batch_id),
    )
    # Built once for all days, which are then replaced one by one: a day may have lost its last row.
    records = cut_lineage(crawl.extracted.select(*WEB_RECORD.fieldNames()))
    quarantine = cut_lineage(crawl.extract_quarantine())
    for day in days:
        d = day.isoformat()
        records.where(F.col("ingestion_date") == F.lit(day)).drop("ingestion_date").write.mode("overwrite").parquet(
            f"{paths.records}/ingestion_date={d}"
        )
        quarantine.where(F.col("ingestion_date") == F.lit(day)).drop("ingestion_date").write.mode("overwrite").parquet(
            f"{paths.quarantine}/ingestion_date={d}"
        )


def run_pages_stream(
    spark: SparkSession, landing: str, sites: DataFrame, state_root: str, files_per_batch: int | None = None
) -> None:
    """Process every page file landed so far, then stop; a later call resumes."""
    paths = PagesStreamPaths(state_root.rstrip("/"))
    reader = spark.readStream.schema(CRAWLED_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, sites, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_records(spark: SparkSession, state_root: str) -> DataFrame:
    """The 16-column web records of every crawl day processed so far."""
    return spark.read.parquet(f"{state_root.rstrip('/')}/records").select(*WEB_RECORD.fieldNames())


def stream_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/quarantine")
