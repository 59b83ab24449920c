"""Repairing the SQL source's publisher facts from other spellings of the same publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions import fold_key
from foliolake.workspace import read_table


def most_frequent(facts: DataFrame, column: str) -> DataFrame:
    """(name_key, <column>): the value on most rows of each key, ties to the smallest. Gaps don't count.

    NULL, blank text and 'Unknown' in any case are gaps.
    """
    told = facts.where((F.regexp_replace(column, r"(?U)\s+", "") != "") & (F.lower(column) != "unknown"))
    votes = told.groupBy("name_key", column).count()
    best = votes.groupBy("name_key").agg(F.min(F.struct(-F.col("count"), column)).alias("best"))
    return best.select("name_key", f"best.{column}")


def repair_publisher_facts(books_metadata: DataFrame, publisher_metadata: DataFrame) -> DataFrame:
    """(publisher, publisher_country, language) for every spelling in either table, the same for all of a publisher.

    Spellings are of one publisher if they are equal but for case and
    surrounding white space. Its facts are those on most of its distinct rows,
    'Unknown' if no row has any. Languages are upper-cased first.
    """
    facts = publisher_metadata.where("publisher IS NOT NULL").select("publisher", "publisher_country", "language").distinct()
    facts = facts.withColumn("name_key", fold_key("publisher")).withColumn("language", F.upper("language"))
    names = books_metadata.select("publisher").union(publisher_metadata.select("publisher")).where("publisher IS NOT NULL").distinct()
    out = names.withColumn("name_key", fold_key("publisher"))
    for column in ("publisher_country", "language"):
        out = out.join(most_frequent(facts, column), "name_key", "left").withColumn(column, F.coalesce(column, F.lit("Unknown")))
    return out.select("publisher", "publisher_country", "language")


def publisher_lookup_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired publisher facts of the stored SQL tables."""
    return repair_publisher_facts(read_table(spark, tables_dir, "books_metadata"), read_table(spark, tables_dir, "publisher_metadata"))
