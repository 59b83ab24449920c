"""One catalogue over both curated tables, matched by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolake.plans.books import books_curated
from foliolake.plans.web import web_catalog_curated


def union_curated(books: DataFrame, web: DataFrame) -> DataFrame:
    """Every row of both curated tables; nothing deduplicated or matched."""
    return books.unionByName(web)


def catalog_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated books and curated web records in the shared schema."""
    return union_curated(books_curated(spark, tables_dir), web_catalog_curated(spark, tables_dir))


def _union_sql() -> str:
    from foliolake.plans.books import BOOKS_CURATED_SQL
    from foliolake.plans.web import WEB_CATALOG_CURATED_SQL

    return f"({BOOKS_CURATED_SQL}) UNION ALL BY NAME ({WEB_CATALOG_CURATED_SQL})"


# Reference SQL (DuckDB dialect): both curated tables, rows kept as they are.
CATALOG_UNION_SQL = _union_sql()
