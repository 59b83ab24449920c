"""Declared schemas and default values; nothing in the library infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source CSV header names, in file order, with the lower-case column names of
# the landed bronze snapshot.
SOURCE_CSV_HEADERS = {
    "ISBN": "isbn",
    "Book-Title": "book_title",
    "Book-Author": "book_author",
    "Year-Of-Publication": "year_of_publication",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_s",
    "Image-URL-M": "image_url_m",
    "Image-URL-L": "image_url_l",
}

BOOKS_RAW = struct(*[(c, S) for c in SOURCE_CSV_HEADERS.values()], ("ingestion_date", DT))
BOOKS_RAW_TEXT = list(SOURCE_CSV_HEADERS.values())

BOOKS_METADATA = struct(("isbn", S), ("publisher", S))
PUBLISHER_METADATA = struct(("publisher", S), ("publisher_country", S), ("language", S))
BOOKS_SQL = struct(
    ("isbn", S), ("publisher", S), ("publisher_country", S), ("language", S), ("ingestion_date", DT)
)

CLEAN_BOOKS = struct(
    ("isbn", S), ("title", S), ("author", S), ("year", I), ("publisher", S),
    ("image_url_s", S), ("image_url_m", S), ("image_url_l", S), ("ingestion_date", DT),
)

# The 16 fields of one bronze web record, in landing order.
WEB_RECORD = struct(
    ("title", S), ("price_gbp", D), ("rating", S), ("availability", S),
    ("availability_count", I), ("category", S), ("upc", S), ("product_type", S),
    ("price_excl_tax_gbp", D), ("price_incl_tax_gbp", D), ("tax_gbp", D), ("num_reviews", I),
    ("description", S), ("product_page_url", S), ("source_page", S), ("ingestion_date", DT),
)

# The curated schema shared by books_curated and web_catalog_curated.
CURATED = struct(
    ("record_source", S), ("title", S), ("isbn", S), ("author", S), ("year", I),
    ("publisher", S), ("publisher_country", S), ("language", S), ("category", S),
    ("upc", S), ("product_type", S), ("price_gbp", D), ("price_excl_tax_gbp", D),
    ("price_incl_tax_gbp", D), ("tax_gbp", D), ("rating", S), ("availability", S),
    ("availability_count", I), ("num_reviews", I), ("description", S),
    ("product_page_url", S), ("source_page", S), ("image_url_s", S), ("image_url_m", S),
    ("image_url_l", S), ("ingestion_date", DT),
)
CURATED_COLUMNS = CURATED.fieldNames()

# Constant columns of a curated book row (source CSV plus SQL lookup).
BOOKS_CURATED_DEFAULTS = {
    "record_source": "csv_sql",
    "category": "Unknown",
    "upc": "",
    "product_type": "",
    "price_gbp": 0.0,
    "price_excl_tax_gbp": 0.0,
    "price_incl_tax_gbp": 0.0,
    "tax_gbp": 0.0,
    "rating": "",
    "availability": "",
    "availability_count": 0,
    "num_reviews": 0,
    "description": "",
    "product_page_url": "",
    "source_page": "",
}

# Constant columns of a curated web row.
WEB_CURATED_DEFAULTS = {
    "record_source": "web",
    "isbn": "",
    "author": "",
    "year": 0,
    "publisher": "",
    "publisher_country": "",
    "language": "",
    "image_url_s": "",
    "image_url_m": "",
    "image_url_l": "",
}

# Stored crawl: one row per HTTP fetch.
CRAWLED_PAGES = struct(
    ("page_id", L), ("site_id", L), ("url", S), ("crawl_date", DT),
    ("fetched_at", T.TimestampType()), ("http_status", I), ("html", S),
)
CATALOG_SITES = struct(("site_id", L), ("base_url", S), ("max_pages", I))

# Landed JSON-lines files, one row per line.
WEB_BRONZE_LINES = struct(
    ("source_file", S), ("line_no", L), ("landed_at", T.TimestampType()), ("value", S)
)

LISTING_ITEM = struct(
    ("page_id", L), ("item_no", I), ("title", S), ("price_gbp", D), ("rating", S),
    ("availability", S), ("detail_url", S), ("source_page", S),
)

QUARANTINE = struct(("url", S), ("page_id", L), ("item_no", I), ("reason", S))
