"""Session helpers: shared work folders, lineage cuts and run dates.

Jobs that must materialise intermediate state (checkpoints, stored tables,
stream progress) write under the folder the cluster names in
``spark.checkpoint.dir``. A local-mode session without that setting gets a
fresh temporary folder, since on one machine local disk is shared storage;
on a cluster the setting is required.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store state need a "
                "folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="foliolake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to the session's full number of shuffle partitions.

    For few rows that take long to work on: Spark merges partitions by their
    size alone, which would leave such rows to one or two tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core while a reader is made here.

    Spark otherwise starts a task for nearly every folder, which takes far
    longer than the listing itself once a table has thousands of them.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_date(df: DataFrame, column: str) -> dt.date:
    """The largest value of a date column (one small aggregate job)."""
    value = df.agg(F.max(column).alias("d")).first()["d"]
    if value is None:
        raise ValueError(f"no {column} values to take a run date from")
    return value


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; a missing table raises Spark's PATH_NOT_FOUND."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Deal rows evenly to as many tasks as the session setting ``foliolake.parse.partitions`` names.

    Parsing pages is slow next to reading them. Set it where the pages are
    stored in few large row groups, which Spark can't split; without it, rows
    are parsed where they are scanned and pages never cross a shuffle.
    """
    partitions = df.sparkSession.conf.get("foliolake.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
