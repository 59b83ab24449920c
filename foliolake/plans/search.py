"""Full-text search over books and web products.

The index has one row per record and word with the word's BM25 weight there.
It is stored in word order, so a search reads only the row groups whose range
of words holds its own; a very common word spreads over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions import normalize_title
from foliolake.functions.text import normalize_title_text
from foliolake.plans.books import books_curated
from foliolake.plans.web import web_latest_by_upc
from foliolake.workspace import cut_lineage, new_work_dir

RECORD = ["record_source", "record_key"]
#: How soon repeats of a word stop to count, and how much long records are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def weigh_words(records: DataFrame) -> DataFrame:
    """(word, record_source, record_key, occurrences, weight) from records with title, author and description.

    Words are those of the normalised text: case, punctuation and Unicode
    composition don't matter. Records without a word have no rows.
    """
    words = F.split(normalize_title(F.concat_ws(" ", "title", "author", "description")), " ")
    texts = cut_lineage(records.select(*RECORD, F.filter(words, lambda w: w != "").alias("words")).where(F.size("words") > 0))
    total = texts.agg(F.count(F.lit(1)).alias("records"), F.avg(F.size("words")).alias("length")).first()
    found = texts.select(*RECORD, F.size("words").alias("length"), F.explode("words").alias("word"))
    found = cut_lineage(found.groupBy("word", *RECORD, "length").agg(F.count(F.lit(1)).alias("occurrences")))
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    n, d = F.col("occurrences"), F.col("holders")
    rarity = F.log(1 + (total["records"] - d + 0.5) / (d + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total["length"] or 1.0)
    weight = rarity * (SATURATION + 1) * n / (n + SATURATION * length)
    return found.join(holders, "word").select("word", *RECORD, "occurrences", weight.alias("weight"))


def store_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index in word order, replacing an earlier one; return it read back."""
    order = ["word", *RECORD]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def search(index: DataFrame, text: str, best: int = 10) -> DataFrame:
    """The ``best`` records for the words of ``text``: (record_source, record_key, score), highest score first."""
    words = sorted(set((normalize_title_text(text) or "").split()))
    scores = index.where(F.col("word").isin(words)).groupBy(*RECORD).agg(F.sum("weight").alias("score"))
    return scores.orderBy(F.desc("score"), *RECORD).limit(best)


def catalog_search_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Index the curated books that have an ISBN and the current web catalogue."""
    columns = ["record_source", "record_key", "title", "author", "description"]
    books = books_curated(spark, tables_dir).where("isbn IS NOT NULL").withColumn("record_key", F.col("isbn"))
    offers = web_latest_by_upc(spark, tables_dir).withColumn("record_key", F.col("upc"))
    index = weigh_words(books.select(*columns).unionByName(offers.select(*columns)))
    return store_index(index, path or new_work_dir(spark, "search-index"))
