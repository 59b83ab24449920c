"""Estimated sales of web products, read from their falling and rising stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.plans.crawl import Crawl
from foliolake.plans.web import web_catalog_curated


def estimate_sales(records: DataFrame) -> DataFrame:
    """(upc, ingestion_date, stock, sold, restocked, revenue) per product and day with a known stock.

    ``records`` has upc, ingestion_date, availability_count and price_gbp.
    Several records of a day count as one, with the smallest stock and price.
    A fall since the product's previous day is taken as sold at that day's
    price, a rise as restocked. Records without product code, day or stock are
    left out, so unknown stock never looks like a sale.
    """
    known = records.where((F.col("upc") != "") & F.col("ingestion_date").isNotNull() & F.col("availability_count").isNotNull())
    days = known.groupBy("upc", "ingestion_date").agg(F.min("availability_count").alias("stock"), F.min("price_gbp").alias("price"))
    fall = F.coalesce(F.lag("stock").over(Window.partitionBy("upc").orderBy("ingestion_date")), "stock").cast("bigint") - F.col("stock")
    zero = F.lit(0).cast("bigint")
    return days.withColumn("fall", fall).select(
        "upc", "ingestion_date", "stock", F.greatest("fall", zero).alias("sold"), F.greatest(-F.col("fall"), zero).alias("restocked"),
        (F.greatest("fall", zero) * F.col("price")).alias("revenue"),
    )


def web_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated sales from the bronze web files and all crawl days together."""
    columns = ["upc", "ingestion_date", "availability_count", "price_gbp"]
    crawled = Crawl.read(spark, tables_dir).parsed().extracted
    return estimate_sales(web_catalog_curated(spark, tables_dir).select(*columns).unionByName(crawled.select(*columns)))
