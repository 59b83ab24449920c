"""File sources: bronze CSV and JSON-lines snapshots, partitioned by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# A quoted empty field reads as this marker first, so it can be told apart
# from an unquoted empty field (NULL) and then restored to ''.
_EMPTY_MARK = "\u0000empty\u0000"

# CSV dialect of the bronze snapshots; only an unquoted empty field is NULL.
CSV_READ_OPTIONS = {
    "emptyValue": _EMPTY_MARK,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of a CSV file, or of a folder's files, in order."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def dated_folders(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """The days of ``folder/ingestion_date=<day>/`` that hold files, with their paths."""
    paths = {file.rsplit("/", 1)[0] for file in spark.read.text(folder).inputFiles()}
    return {dt.date.fromisoformat(path.rsplit("ingestion_date=", 1)[1][:10]): path for path in sorted(paths)}


def read_dated_csv(
    spark: SparkSession,
    folder: str,
    headers: dict[str, str],
    since: dt.date | None = None,
    until: dt.date | None = None,
    multiline: bool = True,
) -> DataFrame:
    """CSV files in ``folder/ingestion_date=<day>/`` as one table of text columns and ``ingestion_date``.

    ``headers`` maps header names to column names. Each day's header is read
    first and its columns are bound by name, so their order may differ from
    day to day and further columns are ignored. A day that lacks one of the
    headers fails here, before any row is read; a file whose header differs
    from the others of its day fails the read. A missing folder fails with
    PATH_NOT_FOUND. Quoted empty fields are '', unquoted ones NULL.
    ``multiline`` allows quoted newlines but makes each file one split.
    """
    root = folder.rstrip("/")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for day, path in dated_folders(spark, root).items():
        if (since is None or day >= since) and (until is None or day <= until):
            header = csv_header(spark, path)
            if header and (missing := [h for h in headers if h not in header]):
                raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
            layouts.setdefault(tuple(header or headers), []).append(path)
    columns = [T.StructField(c, T.StringType()) for c in headers.values()]
    out = spark.createDataFrame([], T.StructType([*columns, T.StructField("ingestion_date", T.DateType())]))
    for header, paths in layouts.items():
        schema = T.StructType([*(T.StructField(h, T.StringType()) for h in header), T.StructField("ingestion_date", T.DateType())])
        options = CSV_READ_OPTIONS | {"multiLine": str(multiline).lower(), "basePath": root}
        rows = spark.read.schema(schema).options(**options).csv(paths)
        text = {c: F.when(F.col(f"`{h}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{h}`")) for h, c in headers.items()}
        bound = rows.select(*[value.alias(c) for c, value in text.items()], "ingestion_date")
        out = bound if len(layouts) == 1 else out.unionByName(bound)
    return out


def read_bronze_csv(
    spark: SparkSession,
    root: str,
    dataset: str,
    columns: list[str],
    since: dt.date | None = None,
    until: dt.date | None = None,
    multiline: bool = True,
) -> DataFrame:
    """All daily CSV snapshots of a dataset as one all-text table plus ``ingestion_date``; see ``read_dated_csv``."""
    return read_dated_csv(spark, f"{root.rstrip('/')}/{dataset}", {c: c for c in columns}, since, until, multiline)


def read_bronze_json_lines(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Landed JSON-lines snapshots as raw lines: (source_file, line_no, landed_at, value).

    Lines are numbered from 1 within each file; ``landed_at`` is the file's
    modification time. Large files are read in splits: each split counts its
    own lines, and the counts of the earlier splits of the file are added.
    Parsing and quarantine happen downstream.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{root.rstrip('/')}/{dataset}")
    split = ["source_file", "split_start"]
    lines = text.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"), "value", F.monotonically_increasing_id().alias("at"),
    )
    # Lines of a split are numbered without a gap, since one task reads them in a row.
    counts = lines.groupBy(*split).agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_at") + 1).alias("shift"))
    return lines.join(starts, split).select("source_file", (F.col("at") + F.col("shift")).alias("line_no"), "landed_at", "value")
