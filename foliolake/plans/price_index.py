"""A price index that compares each product only with itself.

Log prices are the sum of a product's own level and the day's level, fitted by
least squares over all prices. Once the product levels are eliminated, what is
left is one equation per day. Spark sums up its coefficients over all
products; only the days-by-days system is solved on the driver, about 100 MB
for ten years of days.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.plans.web import web_price_history


def linked_to_first(shared: np.ndarray) -> np.ndarray:
    """Which days share a product with the first day, directly or through other days."""
    linked = np.zeros(len(shared), bool)
    new = np.arange(len(shared)) == 0
    while new.any():
        linked |= new
        new = (shared[new] != 0).any(axis=0) & ~linked
    return linked


def day_levels(shared: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each day's level against the first, NaN where they can't be compared.

    ``shared[d, e]`` sums 1 / (prices of the product) over the products priced
    on both days, ``n`` counts each day's prices, and ``sums`` adds up how far
    they are above their product's mean.
    """
    levels = np.full(len(n), np.nan)
    at = np.flatnonzero(linked_to_first(shared))
    levels[at[0]] = 0
    rest = at[1:]
    levels[rest] = np.linalg.solve((np.diag(n) - shared)[np.ix_(rest, rest)], sums[rest])
    return levels


def index_prices(prices: DataFrame) -> DataFrame:
    """(ingestion_date, products, price_index) from one price per (upc, ingestion_date), column ``avg_price``.

    The earliest day has 100. A day that no chain of shared products links to
    it has NULL. Prices that are missing, not finite or not above 0 don't count.
    """
    spark = prices.sparkSession
    sound = prices.where((F.col("avg_price") > 0) & (F.col("avg_price") < float("inf")))
    day = F.struct(F.col("ingestion_date").alias("day"), F.log("avg_price").alias("level"))
    products = sound.groupBy("upc").agg(F.collect_list(day).alias("days"), F.avg(F.log("avg_price")).alias("mean"))
    # A product has at most one price a day, so these lists are short, and sums are combined before they are dealt out.
    own = products.select("days", "mean", F.explode("days").alias("one"))
    totals = own.groupBy("one.day").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("one.level") - F.col("mean")).alias("above")).orderBy("day").toPandas()
    pairs = own.select(F.col("one.day").alias("day"), F.explode("days.day").alias("other"), (1 / F.size("days")).alias("part"))
    shares = pairs.groupBy("day", "other").agg(F.sum("part").alias("part")).toPandas()
    schema = "ingestion_date date, products bigint, price_index double"
    if totals.empty:
        return spark.createDataFrame([], schema)
    place = {day: i for i, day in enumerate(totals["day"])}
    shared = np.zeros((len(place), len(place)))
    shared[shares["day"].map(place), shares["other"].map(place)] = shares["part"]
    levels = day_levels(shared, totals["n"].to_numpy(float), totals["above"].to_numpy())
    rows = [(day, int(n), None if np.isnan(b) else float(100 * np.exp(b))) for day, n, b in zip(totals["day"], totals["n"], levels, strict=True)]
    return spark.createDataFrame(rows, schema)


def web_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price index of the web catalogue."""
    return index_prices(web_price_history(spark, tables_dir))
