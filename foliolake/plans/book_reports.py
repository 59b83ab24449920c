"""Reports over the curated books, the raw CSV snapshots and the SQL lookup.

All are grouped aggregations with map-side partial aggregation, so a hot
publisher or day is combined inside each task before any shuffle. Groups
collected into arrays are bounded by design: the distinct spellings of one
publisher key or the distinct ISBN spellings of one ISBN-13.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.functions import fold_key, isbn13, whole_number
from foliolake.plans.books import (
    BOOKS_CURATED_SQL,
    curate_books,
    publisher_lookup,
    resolve_run_date,
)
from foliolake.workspace import read_table


def _curated(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    raw = read_table(spark, tables_dir, "books_raw")
    return curate_books(
        raw,
        read_table(spark, tables_dir, "books_metadata"),
        read_table(spark, tables_dir, "publisher_metadata"),
        resolve_run_date(raw, run_date),
    )


def publisher_book_counts(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Curated books per (publisher, country, language), with year coverage."""
    return (
        _curated(spark, tables_dir, run_date)
        .groupBy("publisher", "publisher_country", "language")
        .agg(
            F.count(F.lit(1)).alias("books"),
            F.count("year").alias("with_year"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
        )
    )


def top_publishers(spark: SparkSession, tables_dir: str, run_date=None, k: int = 10) -> DataFrame:
    """The ``k`` publishers with most curated books (ties by name), ranked from 1."""
    counts = (
        _curated(spark, tables_dir, run_date)
        .where(F.col("publisher") != "Unknown")
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("books"))
    )
    # orderBy + limit plans as a per-task top-k then one merge of k rows per task.
    top = counts.orderBy(F.col("books").desc(), F.col("publisher").asc()).limit(k)
    # The ranking window sees at most k rows.
    w = Window.orderBy(F.col("books").desc(), F.col("publisher").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "publisher", "books")


def year_histogram(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Curated books per publication decade; unknown years form one NULL row."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return _curated(spark, tables_dir, run_date).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("books")
    )


def publisher_facts_coverage(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Per publisher, how many of its curated books the SQL lookup gave a country and a language."""
    country, language = F.col("publisher_country") != "Unknown", F.col("language") != "Unknown"
    counts = _curated(spark, tables_dir, run_date).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("books"), F.count_if(country).alias("with_country"),
        F.count_if(language).alias("with_language"), F.count_if(country & language).alias("with_both"),
    )
    return counts.withColumn("coverage", F.col("with_both") / F.col("books"))


def books_quality_report(spark: SparkSession, tables_dir: str, max_year: int | None = None) -> DataFrame:
    """Per snapshot day: rows, missing keys, repeats, bad years, missing publishers and images."""
    raw = read_table(spark, tables_dir, "books_raw")
    if max_year is None:
        max_year = resolve_run_date(raw, None).year + 1
    y = whole_number("year_of_publication")
    bad_year = y.isNull() | ~y.between(1, max_year)
    # Identical rows collapse first (partial aggregation absorbs hot copies);
    # the day-level counts then read the collapsed groups.
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("ingestion_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("isbn").isNull(), F.col("n")).otherwise(0)).alias("null_isbn"),
        F.countDistinct("isbn").alias("distinct_isbn"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
        F.sum(F.when(bad_year, F.col("n")).otherwise(0)).alias("bad_year"),
        F.sum(F.when(F.col("publisher").isNull(), F.col("n")).otherwise(0)).alias("null_publisher"),
        F.sum(F.when(F.col("image_url_l").isNull(), F.col("n")).otherwise(0)).alias("missing_image_l"),
    )


def approx_distinct_isbns(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per snapshot day: an HLL estimate of distinct ISBNs and the exact row count.

    HLL sketches merge across tasks in the partial aggregation, so memory is
    fixed per task (2^lg_config_k registers) however large the day; with
    lg_config_k = 14 the relative standard error is about 0.8%.
    """
    raw = read_table(spark, tables_dir, "books_raw")
    return raw.groupBy("ingestion_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("isbn", lg_config_k)).cast("double").alias("est_isbns"),
        F.count(F.lit(1)).alias("days_rows"),
    )


def approx_heavy_publishers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Publishers holding at least ``share`` of all raw CSV rows, with their row counts.

    Per-publisher counts are combined map-side, so the shuffle carries one
    row per publisher per task; the total row count is a scalar subquery.
    The counts are exact, which is within any error bound asked of them.
    """
    raw = read_table(spark, tables_dir, "books_raw")
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "publisher", F.col("n").cast("double").alias("est_rows")
    )


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISBNs whose lookup rows disagree on publisher, country or language."""
    pairs = publisher_lookup(
        read_table(spark, tables_dir, "books_metadata").where(F.col("isbn").isNotNull()),
        read_table(spark, tables_dir, "publisher_metadata"),
    )
    triples = pairs.groupBy("isbn", "publisher", "publisher_country", "language").agg(F.lit(1).alias("_one"))
    return (
        triples.groupBy("isbn")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("publisher")).alias("publishers"),
            F.array_sort(F.collect_set("publisher_country")).alias("countries"),
        )
        .where(F.col("variants") > 1)
    )


def unmatched_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers of the SQL source with no exact match in the publisher table."""
    meta = read_table(spark, tables_dir, "books_metadata")
    known = read_table(spark, tables_dir, "publisher_metadata").where(F.col("publisher").isNotNull())
    counts = meta.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(F.count(F.lit(1)).alias("isbns"))
    unmatched = counts.join(known.select("publisher").distinct(), ["publisher"], "left_anti")
    known_keys = known.select(fold_key("publisher").alias("key")).distinct().withColumn("near_match", F.lit(True))
    keyed = unmatched.withColumn("key", fold_key("publisher"))
    return keyed.join(known_keys, ["key"], "left").select(
        "publisher", "isbns", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def publisher_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher keys (trimmed, case-folded) spelled two or more ways across CSV and SQL."""
    raw = read_table(spark, tables_dir, "books_raw")
    pubs = read_table(spark, tables_dir, "publisher_metadata")
    csv = raw.where(F.col("publisher").isNotNull()).groupBy(F.col("publisher").alias("name")).agg(
        F.count(F.lit(1)).alias("csv_rows")
    )
    lookup = pubs.where(F.col("publisher").isNotNull()).groupBy(F.col("publisher").alias("name")).agg(
        F.count(F.lit(1)).alias("lookup_rows")
    )
    names = csv.join(lookup, "name", "full").withColumn("name_key", fold_key("name"))
    return (
        names.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("_names"),
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.coalesce(F.sum("csv_rows"), F.lit(0)).alias("csv_rows"),
            F.coalesce(F.sum("lookup_rows"), F.lit(0)).alias("lookup_rows"),
        )
        .where(F.col("_names") >= 2)
        .drop("_names")
    )


def books_publisher_mismatch(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Curated books whose publisher matches none the SQL source lists for their ISBN."""
    curated = _curated(spark, tables_dir, run_date).where(
        F.col("isbn").isNotNull() & (F.col("publisher") != "Unknown")
    )
    meta = read_table(spark, tables_dir, "books_metadata").where(
        F.col("isbn").isNotNull() & F.col("publisher").isNotNull()
    )
    per_isbn = (
        meta.groupBy("isbn", "publisher")
        .agg(F.lit(1).alias("_one"))
        .withColumn("folded", fold_key("publisher"))
        .groupBy("isbn")
        .agg(
            F.array_sort(F.collect_list("publisher")).alias("sql_publishers"),
            F.collect_set("folded").alias("_folded"),
        )
    )
    joined = curated.select("isbn", "publisher").join(per_isbn, "isbn", "inner")
    return joined.where(~F.array_contains("sql_publishers", F.col("publisher"))).select(
        "isbn",
        "publisher",
        "sql_publishers",
        F.array_contains("_folded", fold_key("publisher")).alias("case_only"),
    )


def isbn_normalization(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Each curated ISBN's check-digit validity and canonical ISBN-13."""
    curated = _curated(spark, tables_dir, run_date).where(F.col("isbn").isNotNull())
    return curated.select("isbn", isbn13(F.col("isbn")).alias("isbn13")).select(
        "isbn", "isbn13", F.col("isbn13").isNotNull().alias("valid")
    )


def isbn_duplicate_books(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """ISBN-13s held by more than one curated row (one book, several spellings)."""
    curated = _curated(spark, tables_dir, run_date).where(F.col("isbn").isNotNull())
    keyed = curated.select("isbn", "title", isbn13(F.col("isbn")).alias("isbn13")).where(F.col("isbn13").isNotNull())
    return (
        keyed.groupBy("isbn13")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.array_sort(F.collect_set("isbn")).alias("isbns"),
            F.countDistinct("title").alias("titles"),
        )
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )


_CURATED_CTE = "curated AS (" + BOOKS_CURATED_SQL.strip() + ")"

PUBLISHER_BOOK_COUNTS_SQL = f"""
WITH {_CURATED_CTE}
SELECT publisher, publisher_country, language, count(*) AS books, count(year) AS with_year,
       min(year) AS earliest_year, max(year) AS latest_year
FROM curated GROUP BY ALL
"""

TOP_PUBLISHERS_SQL = f"""
WITH {_CURATED_CTE},
c AS (SELECT publisher, count(*) AS books FROM curated WHERE publisher <> 'Unknown' GROUP BY publisher)
SELECT CAST(row_number() OVER (ORDER BY books DESC, publisher ASC) AS INTEGER) AS rank, publisher, books
FROM c ORDER BY books DESC, publisher ASC LIMIT 10
"""

YEAR_HISTOGRAM_SQL = f"""
WITH {_CURATED_CTE}
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS books FROM curated GROUP BY 1
"""

_YEAR_SQL = "TRY_CAST(NULLIF(regexp_extract(year_of_publication, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"

BOOKS_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM books_raw GROUP BY ALL)
SELECT ingestion_date, sum(n) AS rows,
       sum(CASE WHEN isbn IS NULL THEN n ELSE 0 END) AS null_isbn,
       count(DISTINCT isbn) AS distinct_isbn,
       sum(n - 1) AS duplicate_rows,
       sum(CASE WHEN {_YEAR_SQL} IS NULL OR {_YEAR_SQL} NOT BETWEEN 1 AND 2027 THEN n ELSE 0 END) AS bad_year,
       sum(CASE WHEN publisher IS NULL THEN n ELSE 0 END) AS null_publisher,
       sum(CASE WHEN image_url_l IS NULL THEN n ELSE 0 END) AS missing_image_l
FROM g GROUP BY ingestion_date
"""

_LOOKUP_PAIRS = "SELECT m.isbn, m.publisher, p.publisher_country, p.language FROM books_metadata m LEFT JOIN publisher_metadata p ON m.publisher = p.publisher"

LOOKUP_CONFLICTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({_LOOKUP_PAIRS}) WHERE isbn IS NOT NULL)
SELECT isbn, count(*) AS variants,
       COALESCE(list_sort(list_distinct(list(publisher) FILTER (WHERE publisher IS NOT NULL))), []) AS publishers,
       COALESCE(list_sort(list_distinct(list(publisher_country) FILTER (WHERE publisher_country IS NOT NULL))), []) AS countries
FROM t GROUP BY isbn HAVING count(*) > 1
"""

PUBLISHER_FACTS_COVERAGE_SQL = f"""
SELECT publisher, count(*) AS books, count(*) FILTER (publisher_country <> 'Unknown') AS with_country,
       count(*) FILTER (language <> 'Unknown') AS with_language,
       count(*) FILTER (publisher_country <> 'Unknown' AND language <> 'Unknown') AS with_both,
       count(*) FILTER (publisher_country <> 'Unknown' AND language <> 'Unknown') / count(*) AS coverage
FROM ({BOOKS_CURATED_SQL.strip()}) GROUP BY publisher
"""
