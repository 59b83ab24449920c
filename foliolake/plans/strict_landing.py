"""Loading bronze web files whole or not at all.

A landing of a file with one malformed line is refused: its records stay out,
its faulty lines are set apart, and what an earlier sound landing brought stays
as it is until a sound copy lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.operators.json_lines import parse_lines, records
from foliolake.plans.web import project_web_curated
from foliolake.schemas import WEB_RECORD
from foliolake.sinks.files import write_curated
from foliolake.workspace import cut_lineage, new_work_dir, read_table

LANDING = ["source_file", "landed_at"]


def judge_landings(lines: DataFrame) -> DataFrame:
    """(source_file, landed_at, records, faulty) for every landing, one with blank lines only included."""
    counts = parse_lines(lines).groupBy(*LANDING).agg(
        F.count_if(F.col("_reason").isNull()).alias("records"), F.count_if(F.col("_reason").isNotNull()).alias("faulty")
    )
    none = F.lit(0).cast("bigint")
    landings = lines.select(*LANDING).distinct().join(counts, LANDING, "left")
    return landings.select(*LANDING, F.coalesce("records", none).alias("records"), F.coalesce("faulty", none).alias("faulty"))


def load_sound_files(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load each file's latest sound landing into the curated web table at ``table``; report per file.

    ``lines`` has (source_file, line_no, landed_at, value); a line that a
    landing holds twice counts once. Faulty lines go to ``quarantine`` with
    file, landing, line number and reason. Both are replaced whole.

    Returns (source_file, accepted_at, records, refused, faulty_lines): the
    landing that is loaded, NULL if none is sound; its records; how many
    landings were refused; and the faulty lines of the latest one.
    """
    lines = lines.dropDuplicates([*LANDING, "line_no"])
    landings = cut_lineage(judge_landings(lines))
    sound = F.when(F.col("faulty") == 0, F.struct("landed_at", "records"))
    files = landings.groupBy("source_file").agg(
        F.max(sound).alias("accepted"), F.count_if(F.col("faulty") > 0).alias("refused"), F.max(F.struct("landed_at", "faulty")).alias("latest")
    )
    accepted = files.select("source_file", F.col("accepted.landed_at").alias("landed_at"))
    loaded = records(parse_lines(lines.join(accepted, LANDING, "left_semi")), WEB_RECORD)
    write_curated(project_web_curated(loaded), table)
    refused = parse_lines(lines.join(landings.where("faulty > 0"), LANDING, "left_semi")).where(F.col("_reason").isNotNull())
    refused.select(*LANDING, "line_no", F.col("_reason").alias("reason")).write.mode("overwrite").parquet(quarantine)
    return files.select(
        "source_file", F.col("accepted.landed_at").alias("accepted_at"),
        F.coalesce("accepted.records", F.lit(0).cast("bigint")).alias("records"), "refused", F.col("latest.faulty").alias("faulty_lines"),
    )


def web_strict_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored bronze web lines file by file, refusing landings with a malformed line."""
    root = root or new_work_dir(spark, "strict-landing")
    return load_sound_files(read_table(spark, tables_dir, "web_bronze_lines"), f"{root}/web_catalog_curated", f"{root}/quarantine")
