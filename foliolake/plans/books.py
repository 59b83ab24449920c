"""Books from the source CSV snapshots and the SQL lookup.

``clean_books``: rename the CSV headers, validate the year, fill a missing
publisher with 'Unknown' and keep one row per ISBN (the latest snapshot,
ties to the smallest values). ``books_curated`` then enriches each book with
its publisher's country and language from the SQL lookup and widens it to
the shared 26-column curated schema.

Plan shape: the per-ISBN dedup of the books and of the lookup both shuffle
on ``isbn``, so the enrichment join reuses that partitioning and adds no
exchange of its own. The publisher-facts join is a checked broadcast, since
one publisher can hold a tenth of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions import fill_unknown, normalize_year
from foliolake.operators.conform import conform
from foliolake.operators.dedup import asc, desc, keep_first
from foliolake.schemas import BOOKS_CURATED_DEFAULTS, CLEAN_BOOKS, CURATED
from foliolake.workspace import as_date, latest_date, read_table

# Tie-break order for rows of one ISBN on the same snapshot day.
TIE_COLUMNS = ["title", "author", "year", "publisher", "image_url_s", "image_url_m", "image_url_l"]
VERSION_COLUMNS = TIE_COLUMNS


def max_year_for(run_date: dt.date) -> int:
    """Publication years are valid up to the year after the run."""
    return run_date.year + 1


def clean_rows(raw: DataFrame, max_year: int) -> DataFrame:
    """Per-row cleaning of raw CSV rows: rename, year rule, publisher fill."""
    return raw.select(
        F.col("isbn"),
        F.col("book_title").alias("title"),
        F.col("book_author").alias("author"),
        normalize_year("year_of_publication", max_year).alias("year"),
        fill_unknown("publisher").alias("publisher"),
        F.col("image_url_s"),
        F.col("image_url_m"),
        F.col("image_url_l"),
        F.col("ingestion_date"),
    )


def one_row_per_isbn(rows: DataFrame, keep: str = "latest", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per ISBN (all NULL ISBNs are one group).

    ``keep='latest'`` takes the newest snapshot, ``'earliest'`` the oldest;
    ties go to the smallest title, author, year, publisher and image URLs.
    ``extra_keys`` widens the group, e.g. to one row per ISBN and day.
    """
    first = desc("ingestion_date") if keep == "latest" else asc("ingestion_date")
    return keep_first(rows, ["isbn", *extra_keys], first + asc(*TIE_COLUMNS))


def clean_books(raw: DataFrame, run_date: dt.date, keep: str = "latest") -> DataFrame:
    """The cleaned books: one row per ISBN, image URLs as read."""
    rows = clean_rows(raw, max_year_for(run_date))
    return conform(one_row_per_isbn(rows, keep), CLEAN_BOOKS)


def publisher_lookup(books_metadata: DataFrame, publisher_metadata: DataFrame) -> DataFrame:
    """books_metadata LEFT JOIN publisher_metadata on exactly equal publisher.

    A publisher listed twice gives two rows per book; a NULL publisher
    matches nothing.
    """
    facts = publisher_metadata.select("publisher", "publisher_country", "language")
    return books_metadata.select("isbn", "publisher").join(facts, "publisher", "left").select("isbn", *facts.columns)


def facts_from_lookup(pairs: DataFrame) -> DataFrame:
    """One (country, language) per non-NULL ISBN of lookup rows: the smallest country, then language."""
    return keep_first(
        pairs.where(F.col("isbn").isNotNull()).select("isbn", "publisher_country", "language"),
        ["isbn"],
        asc("publisher_country", "language"),
    )


def isbn_facts(books_metadata: DataFrame, publisher_metadata: DataFrame) -> DataFrame:
    """ISBN facts from the two SQL source tables (lookup join, then one row per ISBN)."""
    return facts_from_lookup(publisher_lookup(books_metadata.where(F.col("isbn").isNotNull()), publisher_metadata))


def enrich_and_project(books: DataFrame, facts: DataFrame) -> DataFrame:
    """Join cleaned books to their ISBN facts and widen to the curated schema."""
    enriched = books.join(facts, "isbn", "left")
    values = dict(BOOKS_CURATED_DEFAULTS)
    values.update(
        publisher_country=fill_unknown("publisher_country"),
        language=fill_unknown("language"),
        image_url_s=F.coalesce("image_url_s", F.lit("")),
        image_url_m=F.coalesce("image_url_m", F.lit("")),
        image_url_l=F.coalesce("image_url_l", F.lit("")),
    )
    return conform(enriched, CURATED, values)


def curate_books(
    raw: DataFrame,
    books_metadata: DataFrame,
    publisher_metadata: DataFrame,
    run_date: dt.date,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The curated books table; ``as_of`` rebuilds it from snapshots up to that day."""
    return curate_books_with_facts(raw, isbn_facts(books_metadata, publisher_metadata), run_date, as_of)


def curate_books_with_facts(
    raw: DataFrame, facts: DataFrame, run_date: dt.date, as_of: dt.date | None = None
) -> DataFrame:
    """Curated books from raw CSV rows and per-ISBN facts."""
    if as_of is not None:
        raw = raw.where(F.col("ingestion_date") <= F.lit(as_of))
    books = one_row_per_isbn(clean_rows(raw, max_year_for(run_date)))
    return enrich_and_project(books, facts)


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "books_raw"),
        read_table(spark, tables_dir, "books_metadata"),
        read_table(spark, tables_dir, "publisher_metadata"),
    )


def resolve_run_date(raw: DataFrame, run_date: str | dt.date | None) -> dt.date:
    """The given run date, or the latest snapshot day in the raw books."""
    return as_date(run_date) or latest_date(raw, "ingestion_date")


def books_curated(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Curated books over every snapshot day of ``books_raw``."""
    raw, meta, pubs = _inputs(spark, tables_dir)
    return curate_books(raw, meta, pubs, resolve_run_date(raw, run_date))


def books_curated_as_of(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | dt.date = "2026-05-03",
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Curated books as they stood on ``as_of``, with today's lookup and year bound."""
    raw, meta, pubs = _inputs(spark, tables_dir)
    return curate_books(raw, meta, pubs, resolve_run_date(raw, run_date), as_of=as_date(as_of))


def clean_books_job(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Cleaned books keeping each ISBN's latest snapshot."""
    raw = read_table(spark, tables_dir, "books_raw")
    return clean_books(raw, resolve_run_date(raw, run_date))


def books_first_seen(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Cleaned books keeping each ISBN's earliest snapshot."""
    raw = read_table(spark, tables_dir, "books_raw")
    return clean_books(raw, resolve_run_date(raw, run_date), keep="earliest")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare the jobs with it.
CLEAN_ROWS_CTE = """
clean AS (
  SELECT isbn, book_title AS title, book_author AS author,
         CASE WHEN TRY_CAST(NULLIF(regexp_extract(year_of_publication, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)
                   BETWEEN 1 AND 2027
              THEN TRY_CAST(NULLIF(regexp_extract(year_of_publication, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)
         END AS year,
         COALESCE(publisher, 'Unknown') AS publisher,
         image_url_s, image_url_m, image_url_l, ingestion_date
  FROM books_raw
)"""

TIE_ORDER_SQL = (
    "title ASC NULLS LAST, author ASC NULLS LAST, year ASC NULLS LAST, publisher ASC NULLS LAST, "
    "image_url_s ASC NULLS LAST, image_url_m ASC NULLS LAST, image_url_l ASC NULLS LAST"
)

CLEAN_BOOKS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY ingestion_date DESC, {TIE_ORDER_SQL}) AS rn
  FROM clean
)
SELECT isbn, title, author, year, publisher, image_url_s, image_url_m, image_url_l, ingestion_date
FROM ranked WHERE rn = 1
"""

BOOKS_FIRST_SEEN_SQL = CLEAN_BOOKS_SQL.replace("ingestion_date DESC", "ingestion_date ASC")

ISBN_FACTS_CTE = """
facts AS (
  SELECT isbn, publisher_country, language FROM (
    SELECT m.isbn, p.publisher_country, p.language,
           row_number() OVER (PARTITION BY m.isbn
                              ORDER BY p.publisher_country ASC NULLS LAST, p.language ASC NULLS LAST) AS rn
    FROM books_metadata m LEFT JOIN publisher_metadata p ON m.publisher = p.publisher
    WHERE m.isbn IS NOT NULL
  ) WHERE rn = 1
)"""

CURATED_SELECT_SQL = """
SELECT 'csv_sql' AS record_source, b.title, b.isbn, b.author, b.year, b.publisher,
       COALESCE(f.publisher_country, 'Unknown') AS publisher_country,
       COALESCE(f.language, 'Unknown') AS language,
       'Unknown' AS category, '' AS upc, '' AS product_type,
       0.0::DOUBLE AS price_gbp, 0.0::DOUBLE AS price_excl_tax_gbp, 0.0::DOUBLE AS price_incl_tax_gbp,
       0.0::DOUBLE AS tax_gbp, '' AS rating, '' AS availability, 0 AS availability_count, 0 AS num_reviews,
       '' AS description, '' AS product_page_url, '' AS source_page,
       COALESCE(b.image_url_s, '') AS image_url_s, COALESCE(b.image_url_m, '') AS image_url_m,
       COALESCE(b.image_url_l, '') AS image_url_l, b.ingestion_date
FROM books b LEFT JOIN facts f ON b.isbn = f.isbn
"""

BOOKS_CURATED_SQL = f"""
WITH {CLEAN_ROWS_CTE},
books AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY ingestion_date DESC, {TIE_ORDER_SQL}) AS rn
    FROM clean
  ) WHERE rn = 1
),
{ISBN_FACTS_CTE}
{CURATED_SELECT_SQL}
"""

BOOKS_CURATED_AS_OF_SQL = BOOKS_CURATED_SQL.replace(
    "FROM clean\n  ) WHERE rn = 1", "FROM clean WHERE ingestion_date <= DATE '2026-05-03'\n  ) WHERE rn = 1"
)
