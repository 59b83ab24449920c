"""Incremental curated web table from landed JSON-lines files, as a stream.

Landed lines arrive as files in a landing folder (one file per landing of
a source file, oldest first). Structured Streaming's file source tracks
which files were processed in its checkpoint; each micro-batch is handled
by ``foreachBatch``:

1. the batch's landings (source_file, landed_at) are compared with a
   registry of files seen in earlier batches; a file's first landing is
   kept, later landings of the same file are ignored;
2. kept lines are parsed and projected exactly as the batch curated web
   table; malformed lines go to a quarantine table;
3. per record day, on-time and late record counts are added.

Every output of batch ``n`` is written under ``batch=n`` with overwrite, so
a batch replayed after a restart (same files, same id) replaces its own
output: nothing is lost or counted twice. Work per batch is joins on small
per-landing aggregates; no file's lines are grouped into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foliolake.operators.json_lines import field, parse_lines, quarantined
from foliolake.plans.web import project_web_curated
from foliolake.schemas import CURATED, WEB_BRONZE_LINES, WEB_RECORD
from foliolake.workspace import spread

LATE_AFTER_DAYS = 3


@dataclass(frozen=True)
class WebStreamPaths:
    """Folders of one incremental web job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/daily_counts"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first)."""
    try:
        df = spark.read.schema(schema + ", batch bigint").parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") < batch_id).drop("batch")


def _write(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def first_landings(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """(source_file, landed_at) of files whose first landing is in this batch."""
    landings = batch.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    return landings.join(seen.select("source_file"), ["source_file"], "left_anti")


def process_batch(batch: DataFrame, batch_id: int, paths: WebStreamPaths) -> None:
    spark = batch.sparkSession
    seen = _earlier(spark, paths.registry, "source_file string, landed_at timestamp", batch_id)
    firsts = first_landings(batch, seen)
    _write(firsts, paths.registry, batch_id)
    firsts = spark.read.parquet(f"{paths.registry}/batch={batch_id}")
    kept = batch.join(firsts, ["source_file", "landed_at"], "left_semi").dropDuplicates(
        ["source_file", "line_no", "landed_at"]
    )
    # Parsing costs far more than writing: all three outputs come from one pass over the lines.
    parsed = parse_lines(spread(kept, "source_file", "line_no"))
    fields = [field(F.col("_obj"), f.name, f.dataType).alias(f.name) for f in WEB_RECORD.fields]
    lines = parsed.select("source_file", "line_no", "landed_at", "value", "_reason", *fields).persist()
    try:
        _write(quarantined(lines), paths.quarantine, batch_id)
        recs = lines.where(F.col("_reason").isNull()).select("line_no", "landed_at", *WEB_RECORD.fieldNames())
        # A task writes a file for every day it holds, and files take longer to make than to fill:
        # each day goes to as many tasks as there are cores, not to all partitions.
        by_day = recs.repartition("ingestion_date", F.col("line_no") % spark.sparkContext.defaultParallelism)
        _write(project_web_curated(by_day), paths.curated, batch_id, ("ingestion_date",))
        # Midnight UTC of ingestion_date + LATE_AFTER_DAYS, independent of the session time zone.
        deadline = F.timestamp_seconds((F.unix_date("ingestion_date") + LATE_AFTER_DAYS).cast("bigint") * 86400)
        on_time = F.col("landed_at") < deadline
        counts = recs.where(F.col("ingestion_date").isNotNull()).groupBy("ingestion_date").agg(
            F.count(F.when(on_time, 1)).alias("records"), F.count(F.when(~on_time, 1)).alias("late_records")
        )
        _write(counts, paths.counts, batch_id)
    finally:
        lines.unpersist()


def run_web_stream(
    spark: SparkSession, landing_dir: str, state_root: str, files_per_batch: int | None = None
) -> None:
    """Process every file landed so far, then stop; a later call resumes where this one ended."""
    paths = WebStreamPaths(state_root.rstrip("/"))
    reader = spark.readStream.schema(WEB_BRONZE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_curated(spark: SparkSession, state_root: str) -> DataFrame:
    """The incremental curated web table (all batches)."""
    schema = T.StructType([*CURATED.fields, T.StructField("batch", T.LongType())])
    df = spark.read.schema(schema).parquet(f"{state_root.rstrip('/')}/curated")
    return df.select(*CURATED.fieldNames())


def stream_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/quarantine").drop("batch")


def stream_daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """On-time and late record counts per record day, summed over all batches."""
    parts = spark.read.parquet(f"{state_root.rstrip('/')}/daily_counts")
    return parts.groupBy("ingestion_date").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("late_records").cast("bigint").alias("late_records")
    )
