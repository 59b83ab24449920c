"""Write small made-up tables in the stored layout (one Parquet folder per table)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from foliolake import schemas


def write_tables(spark: SparkSession, tables_dir: str, **tables: list[tuple]) -> str:
    schema_of = {
        "books_raw": schemas.BOOKS_RAW,
        "books_metadata": schemas.BOOKS_METADATA,
        "publisher_metadata": schemas.PUBLISHER_METADATA,
        "catalog_sites": schemas.CATALOG_SITES,
        "crawled_pages": schemas.CRAWLED_PAGES,
        "web_bronze_lines": schemas.WEB_BRONZE_LINES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of[name]).write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")
    return tables_dir
