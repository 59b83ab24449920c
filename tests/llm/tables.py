"""Write small made-up tables where the operators read them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def write_table(spark: SparkSession, folder: Path, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
