"""The curated web table from landed JSON-lines snapshots, and reports on it.

Every landed file may arrive more than once; only its latest landing counts.
Each kept line becomes one curated row (no dedup across days or files), in
the same 26-column schema as the curated books. Product-level views pick one
latest record per UPC with a windowed top-1 that is pre-limited per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.functions import lenient_count
from foliolake.operators.conform import conform
from foliolake.operators.dedup import asc, desc, keep_first
from foliolake.operators.json_lines import latest_landing, parse_lines, quarantined, raw_number_text, records
from foliolake.schemas import CURATED, CURATED_COLUMNS, WEB_CURATED_DEFAULTS, WEB_RECORD
from foliolake.workspace import read_table


def web_records(lines: DataFrame, lenient_counts: bool = False) -> DataFrame:
    """Typed 16-field web records of the latest landing of each file."""
    parsed = parse_lines(latest_landing(lines))
    recs = records(parsed, WEB_RECORD, keep=("_obj",))
    if lenient_counts:
        recs = recs.withColumns(
            {c: lenient_count(raw_number_text(F.col("_obj"), c)) for c in ("availability_count", "num_reviews")}
        )
    return recs.drop("_obj")


def project_web_curated(recs: DataFrame) -> DataFrame:
    """Widen web records to the curated schema with the web defaults."""
    return conform(recs, CURATED, WEB_CURATED_DEFAULTS)


def curate_web(lines: DataFrame, lenient_counts: bool = False) -> DataFrame:
    return project_web_curated(web_records(lines, lenient_counts))


def latest_by_upc(curated: DataFrame) -> DataFrame:
    """One record per non-empty UPC: the latest day, ties to the smallest other columns."""
    rest = [c for c in CURATED_COLUMNS if c not in ("upc", "ingestion_date")]
    with_upc = curated.where(F.col("upc").isNotNull() & (F.col("upc") != ""))
    return keep_first(with_upc, ["upc"], desc("ingestion_date") + asc(*rest))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_bronze_lines")


def web_catalog_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated web rows over all landed days, without dedup."""
    return curate_web(_lines(spark, tables_dir))


def bronze_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not exactly one JSON object, with the fault."""
    return quarantined(parse_lines(latest_landing(_lines(spark, tables_dir))))


def web_counts_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated web rows with lenient counts: truncated numbers, 0 when missing."""
    return curate_web(_lines(spark, tables_dir), lenient_counts=True)


def web_latest_by_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current web catalogue: the latest record of each product code."""
    return latest_by_upc(web_catalog_curated(spark, tables_dir))


def web_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price range and mean per product, with the change since its previous day."""
    cur = web_catalog_curated(spark, tables_dir).where(
        F.col("upc").isNotNull() & (F.col("upc") != "") & F.col("ingestion_date").isNotNull()
    )
    daily = cur.groupBy("upc", "ingestion_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("price_gbp").alias("min_price"),
        F.max("price_gbp").alias("max_price"),
        F.avg("price_gbp").alias("avg_price"),
    )
    w = Window.partitionBy("upc").orderBy("ingestion_date")
    return (
        daily.withColumn("prev_date", F.lag("ingestion_date").over(w))
        .withColumn("change", F.col("avg_price") - F.lag("avg_price").over(w))
    )


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category: records, priced records, min, max and mean price."""
    return web_catalog_curated(spark, tables_dir).groupBy("ingestion_date", "category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("price_gbp").alias("priced"),
        F.min("price_gbp").alias("min_price"),
        F.max("price_gbp").alias("max_price"),
        F.avg("price_gbp").alias("avg_price"),
    )


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per category and rating in the current catalogue, with the share."""
    counts = web_latest_by_upc(spark, tables_dir).groupBy("category", "rating").agg(
        F.count(F.lit(1)).alias("products")
    )
    total = F.sum("products").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("products") / total)


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per category.

    ``percentile_approx`` keeps a mergeable summary of bounded size per
    group, combined map-side; rank error is at most products / accuracy.
    """
    cur = web_latest_by_upc(spark, tables_dir).where(F.col("price_gbp").isNotNull())
    q = F.percentile_approx("price_gbp", [0.5, 0.9], accuracy)
    return cur.groupBy("category").agg(F.count(F.lit(1)).alias("products"), q.alias("_q")).select(
        "category", "products", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def web_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record day: unknown ratings and categories, missing counts, text and codes."""
    cur = web_catalog_curated(spark, tables_dir)
    has_upc = F.col("upc").isNotNull() & (F.col("upc") != "")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return cur.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("rating").isNull() | (F.col("rating") == "Unknown")).alias("unknown_rating"),
        n(F.col("availability_count").isNull()).alias("null_availability_count"),
        n(F.col("description").isNull() | (F.col("description") == "")).alias("empty_description"),
        n(F.col("category").isNull() | (F.col("category") == "Unknown")).alias("unknown_category"),
        n(~has_upc | F.col("upc").isNull()).alias("missing_upc"),
        F.countDistinct(F.when(has_upc, F.col("upc"))).alias("distinct_upc"),
    )


def web_product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day each product was seen, days seen, records, and whether still active."""
    cur = web_catalog_curated(spark, tables_dir).where(
        F.col("upc").isNotNull() & (F.col("upc") != "") & F.col("ingestion_date").isNotNull()
    )
    last_day = cur.select(F.max("ingestion_date")).scalar()
    return cur.groupBy("upc").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.countDistinct("ingestion_date").alias("days_seen"),
        F.count(F.lit(1)).alias("records"),
    ).withColumn("active", F.col("last_seen") == last_day)


def _web_json_field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(value, {path})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(value, {path}) END AS {name}"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(json_extract_string(value, {path}) AS DOUBLE) END AS {name}"
    if kind == "int":
        return (
            f"CASE WHEN {t} IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string(value, {path}) AS INTEGER) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match(json_extract_string(value, {path}), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(value, {path}) AS INTEGER) END AS {name}"
        )
    if kind == "date":
        return f"CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, {path}) AS DATE) END AS {name}"
    raise ValueError(kind)


_WEB_FIELDS = [
    ("title", "string"), ("price_gbp", "double"), ("rating", "string"), ("availability", "string"),
    ("availability_count", "int"), ("category", "string"), ("upc", "string"), ("product_type", "string"),
    ("price_excl_tax_gbp", "double"), ("price_incl_tax_gbp", "double"), ("tax_gbp", "double"),
    ("num_reviews", "int"), ("description", "string"), ("product_page_url", "string"),
    ("source_page", "string"), ("ingestion_date", "date"),
]

WEB_RECORDS_CTE = (
    "kept AS (SELECT DISTINCT source_file, line_no, landed_at, value FROM web_bronze_lines l "
    "WHERE landed_at = (SELECT max(landed_at) FROM web_bronze_lines m WHERE m.source_file = l.source_file)),\n"
    "recs AS (SELECT " + ", ".join(_web_json_field_sql(n, k) for n, k in _WEB_FIELDS)
    + " FROM kept WHERE trim(value) <> '' AND json_valid(value) AND json_type(value) = 'OBJECT')"
)

WEB_CATALOG_CURATED_SQL = f"""
WITH {WEB_RECORDS_CTE}
SELECT 'web' AS record_source, title, '' AS isbn, '' AS author, 0 AS year, '' AS publisher,
       '' AS publisher_country, '' AS language, category, upc, product_type, price_gbp,
       price_excl_tax_gbp, price_incl_tax_gbp, tax_gbp, rating, availability, availability_count,
       num_reviews, description, product_page_url, source_page, '' AS image_url_s, '' AS image_url_m,
       '' AS image_url_l, ingestion_date
FROM recs
"""

_CURATED_WEB_CTE = "web AS (" + WEB_CATALOG_CURATED_SQL.strip() + ")"

WEB_LATEST_BY_UPC_SQL = f"""
WITH {_CURATED_WEB_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY upc ORDER BY ingestion_date DESC NULLS LAST,
    {", ".join(c + " ASC NULLS LAST" for c in CURATED_COLUMNS if c not in ("upc", "ingestion_date"))}) AS rn
  FROM web WHERE upc IS NOT NULL AND upc <> ''
) WHERE rn = 1
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH {_CURATED_WEB_CTE}
SELECT ingestion_date, category, count(*) AS records, count(price_gbp) AS priced,
       min(price_gbp) AS min_price, max(price_gbp) AS max_price, avg(price_gbp) AS avg_price
FROM web GROUP BY ALL
"""

WEB_PRICE_HISTORY_SQL = f"""
WITH {_CURATED_WEB_CTE},
d AS (SELECT upc, ingestion_date, count(*) AS records, min(price_gbp) AS min_price,
             max(price_gbp) AS max_price, avg(price_gbp) AS avg_price
      FROM web WHERE upc IS NOT NULL AND upc <> '' AND ingestion_date IS NOT NULL GROUP BY ALL)
SELECT *, lag(ingestion_date) OVER (PARTITION BY upc ORDER BY ingestion_date) AS prev_date,
       avg_price - lag(avg_price) OVER (PARTITION BY upc ORDER BY ingestion_date) AS change
FROM d
"""

RATING_DISTRIBUTION_SQL = f"""
WITH latest AS ({WEB_LATEST_BY_UPC_SQL.strip()}),
c AS (SELECT category, rating, count(*) AS products FROM latest GROUP BY ALL)
SELECT *, products / sum(products) OVER (PARTITION BY category) AS share FROM c
"""

WEB_QUALITY_REPORT_SQL = f"""
WITH {_CURATED_WEB_CTE}
SELECT ingestion_date, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL OR rating = 'Unknown') AS unknown_rating,
       count(*) FILTER (WHERE availability_count IS NULL) AS null_availability_count,
       count(*) FILTER (WHERE description IS NULL OR description = '') AS empty_description,
       count(*) FILTER (WHERE category IS NULL OR category = 'Unknown') AS unknown_category,
       count(*) FILTER (WHERE upc IS NULL OR upc = '') AS missing_upc,
       count(DISTINCT upc) FILTER (WHERE upc IS NOT NULL AND upc <> '') AS distinct_upc
FROM web GROUP BY ALL
"""

WEB_PRODUCT_LIFECYCLE_SQL = f"""
WITH {_CURATED_WEB_CTE},
w AS (SELECT * FROM web WHERE upc IS NOT NULL AND upc <> '' AND ingestion_date IS NOT NULL)
SELECT upc, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       count(DISTINCT ingestion_date) AS days_seen, count(*) AS records,
       max(ingestion_date) = (SELECT max(ingestion_date) FROM w) AS active
FROM w GROUP BY upc
"""
