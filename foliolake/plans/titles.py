"""One row per title of both curated tables: its book editions and its current web offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions import normalize_title
from foliolake.plans.books import books_curated
from foliolake.plans.web import web_latest_by_upc


def join_titles(books: DataFrame, offers: DataFrame) -> DataFrame:
    """Editions (isbn, title, author, year) and offers (upc, title, price_gbp) by normalised title.

    Books without an ISBN don't count, nor do titles without a letter or digit.
    """
    named = lambda rows: rows.withColumn("norm_title", normalize_title("title")).where("norm_title != ''")
    editions = named(books.where("isbn IS NOT NULL")).groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("editions"), F.count_distinct("author").alias("authors"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    priced = F.when(F.col("price_gbp").isNotNull(), F.struct("price_gbp", "upc"))
    offered = named(offers).groupBy("norm_title").agg(F.count(F.lit(1)).alias("offers"), F.min(priced).alias("cheapest"))
    zero = F.lit(0).cast("bigint")
    return editions.join(offered, "norm_title", "full").select(
        "norm_title", F.coalesce("editions", zero).alias("editions"), F.coalesce("authors", zero).alias("authors"),
        "first_year", "last_year", F.coalesce("offers", zero).alias("offers"),
        F.col("cheapest.price_gbp").alias("lowest_price"), F.col("cheapest.upc").alias("cheapest_upc"),
    )


def title_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title of the curated books and the current web catalogue once."""
    return join_titles(books_curated(spark, tables_dir), web_latest_by_upc(spark, tables_dir))
