"""The stored web crawl: listing pages give items, detail pages complete them.

Plan shape, chosen for large crawls:

* Every usable page (HTTP 200 with a body) is parsed once, where it is
  scanned, by an Arrow pass (``mapInArrow``); the raw HTML never crosses a
  shuffle. Only the small parsed rows are joined.
* The page chosen for a URL on a crawl day (latest usable fetch, ties to the
  largest page_id) is a grouped ``max`` over a struct, combined map-side, so
  a URL retried many times costs one row per task in the shuffle.
* Items meet their detail pages through equi-joins on (URL, crawl day).
* Changes between days compare SHA-256 digests of pages, not the pages.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions import (
    attribute_or_default,
    availability_count,
    parse_price,
    rating_from_classes,
    url_host,
    whole_number,
)
from foliolake.operators.dedup import asc, keep_first
from foliolake.operators.html_extract import (
    count_incomplete_rows,
    extract_detail_fields,
    extract_links,
    extract_listing_items,
    extract_page_fields,
)
from foliolake.schemas import WEB_RECORD
from foliolake.sinks.files import day_path, replace_json_days
from foliolake.sources.http import FETCH_SCHEMA, fetch_pages
from foliolake.workspace import as_date, cut_lineage, new_work_dir, read_table

LISTING_URL = r"page-[0-9]+\.html$"
DETAIL_URL = r"/index\.html$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def usable(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def listing_urls(sites: DataFrame) -> DataFrame:
    """Listing URLs of pages 1..max_pages per site ('page-1.html' -> 'page-N.html')."""
    n = F.col("max_pages")
    expanded = sites.where(n >= 1).select(
        "site_id", "base_url", F.explode(F.sequence(F.lit(1), n)).alias("page_no")
    )
    return expanded.select(
        "site_id",
        F.col("page_no").cast("int").alias("page_no"),
        F.replace(
            F.col("base_url"), F.lit("page-1.html"), F.format_string("page-%d.html", F.col("page_no"))
        ).alias("url"),
    )


def fetch_choice(pages: DataFrame) -> DataFrame:
    """Per URL and crawl day: attempts, last status, chosen usable page and lateness."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    agg = pages.groupBy("url", "crawl_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).alias("_last"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_ok"),
    )
    return agg.select(
        "url",
        "crawl_date",
        "attempts",
        F.col("_last.http_status").alias("last_status"),
        F.col("_ok.page_id").alias("page_id"),
        F.when(F.col("_ok").isNotNull(), utc_date(F.col("_ok.fetched_at")) > F.col("crawl_date")).alias("late"),
    )


def typed_items(raw: DataFrame) -> DataFrame:
    """Listing items with native typing and a failure reason (NULL when fine)."""
    price = parse_price("price_text")
    reason = F.coalesce(
        F.col("error"),
        F.when(price.isNull(), F.concat(F.lit("unreadable price: "), F.coalesce("price_text", F.lit("NULL")))),
    )
    return raw.select(
        "page_id",
        "item_no",
        "title",
        price.alias("price_gbp"),
        rating_from_classes("rating_classes").alias("rating"),
        "availability",
        "detail_url",
        "source_page",
        reason.alias("reason"),
    )


def build_records(items: DataFrame) -> DataFrame:
    """Complete items joined to their detail fields into 16-column web records.

    Expects item columns plus ``crawl_date``, ``detail_page_id``, ``attrs``
    (map), ``table_error``, ``description`` and ``category``; adds ``reason``.
    """
    a = F.col("attrs")

    def price_attr(key: str) -> tuple[Column, Column]:
        text = F.try_element_at(a, F.lit(key))
        value = F.when(text.isNull(), F.lit(0.0)).otherwise(parse_price(text))
        bad = text.isNotNull() & value.isNull()
        return value, F.when(bad, F.concat(F.lit(f"unreadable {key}: "), text))

    excl, excl_bad = price_attr("Price (excl. tax)")
    incl, incl_bad = price_attr("Price (incl. tax)")
    tax, tax_bad = price_attr("Tax")
    reviews_text = F.try_element_at(a, F.lit("Number of reviews"))
    reviews = F.when(reviews_text.isNull(), F.lit(0)).otherwise(whole_number(reviews_text))
    reviews_bad = F.when(
        reviews_text.isNotNull() & reviews.isNull(), F.concat(F.lit("unreadable Number of reviews: "), reviews_text)
    )
    availability = attribute_or_default(a, "Availability", F.col("availability"))
    reason = F.coalesce(
        F.when(F.col("detail_page_id").isNull(), F.lit("no usable detail page fetched on the crawl day")),
        F.col("table_error"),
        excl_bad,
        incl_bad,
        tax_bad,
        reviews_bad,
    )
    return items.select(
        "page_id",
        "item_no",
        "site_id",
        "title",
        "price_gbp",
        "rating",
        availability.alias("availability"),
        availability_count(availability).alias("availability_count"),
        F.coalesce("category", F.lit("Unknown")).alias("category"),
        attribute_or_default(a, "UPC", F.lit("")).alias("upc"),
        attribute_or_default(a, "Product Type", F.lit("")).alias("product_type"),
        excl.alias("price_excl_tax_gbp"),
        incl.alias("price_incl_tax_gbp"),
        tax.alias("tax_gbp"),
        reviews.cast("int").alias("num_reviews"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.col("detail_url").alias("product_page_url"),
        "source_page",
        F.col("crawl_date").alias("ingestion_date"),
        reason.alias("reason"),
    )


def parse_listing(listing: DataFrame) -> DataFrame:
    """Typed items (with crawl_date, site_id and failure reason) of the given usable pages."""
    items = typed_items(extract_listing_items(listing))
    return items.join(listing.select("page_id", "crawl_date", "site_id"), "page_id")


def is_listing(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """The pages that are listing pages of the shops, those included that a shop names in another way."""
    other = listing_urls(sites).where(~F.col("url").rlike(LISTING_URL)).select("url", F.lit(True).alias("listed")).distinct()
    flagged = pages.join(other, "url", "left")
    return flagged.where(F.col("url").rlike(LISTING_URL) | F.col("listed")).drop("listed")


def parse_numbered_listing(usable_pages: DataFrame) -> DataFrame:
    """Items of the pages whose URL has a listing page number."""
    return parse_listing(usable_pages.where(F.col("url").rlike(LISTING_URL)))


def parse_site_listing(usable_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Items of all listing pages of the shops."""
    return parse_listing(is_listing(usable_pages, sites))


def parse_detail(usable_pages: DataFrame) -> DataFrame:
    """Product fields of usable pages, with the attribute map."""
    return extract_detail_fields(usable_pages).withColumn("attrs", F.map_from_entries("attributes"))


class Crawl:
    """Lazily built frames over one stored crawl (sites and fetched pages)."""

    def __init__(
        self,
        sites: DataFrame,
        pages: DataFrame,
        listing_items: DataFrame | None = None,
        detail_fields: DataFrame | None = None,
    ):
        """``listing_items``/``detail_fields`` may be given already parsed;
        ``pages`` then needs no HTML, only a non-NULL marker where a body exists."""
        self.sites = sites
        self.pages = pages
        if listing_items is not None:
            self.__dict__["listing_items"] = listing_items
        if detail_fields is not None:
            self.__dict__["detail_fields"] = detail_fields

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Crawl:
        return cls(read_table(spark, tables_dir, "catalog_sites"), read_table(spark, tables_dir, "crawled_pages"))

    def of_day(self, day: dt.date) -> Crawl:
        """The crawl of one day; only that day's pages are read and parsed."""
        return Crawl(self.sites, self.pages.where(F.col("crawl_date") == F.lit(day)))

    def parsed(self) -> Crawl:
        """The same crawl with every usable page read and parsed once, and the results stored."""
        fields = cut_lineage(extract_page_fields(self.usable_pages))
        bodies = fields.select("page_id", F.lit("").alias("html"))
        pages = self.pages.drop("html").join(bodies, "page_id", "left")
        found = is_listing(fields, self.sites).select("page_id", F.col("url").alias("source_page"), F.posexplode("items"))
        raw = found.select("page_id", (F.col("pos") + 1).alias("item_no"), "source_page", "col.*")
        items = typed_items(raw).join(pages.select("page_id", "crawl_date", "site_id"), "page_id")
        return Crawl(self.sites, pages, items, fields.drop("url", "items").withColumn("attrs", F.map_from_entries("attributes")))

    @cached_property
    def choices(self) -> DataFrame:
        return fetch_choice(self.pages.select("url", "crawl_date", "fetched_at", "page_id", "http_status", "html"))

    @cached_property
    def chosen(self) -> DataFrame:
        """(url, crawl_date, page_id) of the usable page chosen for each URL and day."""
        return self.choices.where(F.col("page_id").isNotNull()).select("url", "crawl_date", "page_id")

    @cached_property
    def usable_pages(self) -> DataFrame:
        return self.pages.where(usable(self.pages))

    @cached_property
    def numbered_items(self) -> DataFrame:
        """Typed items of every usable page with a listing number, failures included (see ``reason``)."""
        return parse_numbered_listing(self.usable_pages)

    @cached_property
    def listing_items(self) -> DataFrame:
        """Typed items of every usable listing page of the shops, however its URL ends."""
        return parse_site_listing(self.usable_pages, self.sites)

    @cached_property
    def detail_fields(self) -> DataFrame:
        """Product fields of every usable page: items name their detail pages by URL, whatever it looks like."""
        return parse_detail(self.usable_pages)

    @cached_property
    def detail_page_fields(self) -> DataFrame:
        """Product fields of the usable pages with a detail page's URL."""
        return parse_detail(self.usable_pages.where(F.col("url").rlike(DETAIL_URL)))

    def items_with_detail(self, items: DataFrame) -> DataFrame:
        """Items (with crawl_date) plus the chosen detail page id on the same day."""
        chosen = self.chosen.select(
            F.col("url").alias("detail_url"), "crawl_date", F.col("page_id").alias("detail_page_id")
        )
        return items.join(chosen, ["detail_url", "crawl_date"], "left")

    def complete(self, items: DataFrame) -> DataFrame:
        """Records (and failure reasons) for items: detail join, then build."""
        paired = self.items_with_detail(items)
        fields = self.detail_fields.select(
            F.col("page_id").alias("detail_page_id"), "attrs", "table_error", "description", "category"
        )
        return build_records(paired.join(fields, "detail_page_id", "left"))

    @cached_property
    def crawl_days(self) -> list[dt.date]:
        """Distinct crawl days (a short list: one entry per day crawled)."""
        return sorted(r[0] for r in self.pages.select("crawl_date").distinct().collect())

    def listing_targets(self) -> DataFrame:
        """Each site's listing URLs for every crawl day."""
        days = F.array(*[F.lit(d) for d in self.crawl_days]) if self.crawl_days else F.array().cast("array<date>")
        return listing_urls(self.sites).withColumn("crawl_date", F.explode(days))

    @cached_property
    def extract_attempts(self) -> DataFrame:
        """All items of the chosen listing pages of each site and day, built or failed."""
        targets = self.listing_targets().join(self.chosen, ["url", "crawl_date"], "inner")
        items = self.listing_items.drop("site_id", "crawl_date")
        site_items = targets.select("site_id", "crawl_date", "page_id").join(items, "page_id")
        ok_items = site_items.where(F.col("reason").isNull()).drop("reason")
        built = self.complete(ok_items)
        failed = site_items.where(F.col("reason").isNotNull()).select(
            "page_id", "item_no", "site_id", F.col("crawl_date").alias("ingestion_date"),
            F.col("source_page").alias("url"), "reason",
        )
        return built, failed

    @cached_property
    def extracted(self) -> DataFrame:
        """web_extract rows with their listing page_id, item_no and site_id."""
        built, _ = self.extract_attempts
        return built.where(F.col("reason").isNull()).drop("reason")

    def extract_quarantine(self) -> DataFrame:
        """Listing URLs without a page, failed items and incomplete items, with reasons."""
        built, failed = self.extract_attempts
        missing = self.listing_targets().join(self.chosen, ["url", "crawl_date"], "left_anti").select(
            F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("item_no"), "site_id",
            F.col("crawl_date").alias("ingestion_date"), "url",
            F.lit("no usable listing page fetched on the crawl day").alias("reason"),
        )
        bad = built.where(F.col("reason").isNotNull()).select(
            "page_id", "item_no", "site_id", "ingestion_date", F.col("product_page_url").alias("url"), "reason"
        )
        return missing.unionByName(failed).unionByName(bad)


# ---------------------------------------------------------------- queries


def catalog_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs of pages 1 to max_pages for each shop."""
    return listing_urls(read_table(spark, tables_dir, "catalog_sites"))


def crawl_fetch_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL and crawl day: attempts, last status, the usable page chosen, and lateness."""
    return Crawl.read(spark, tables_dir).choices


def parse_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every stored listing page; failing items are left out (see quarantine)."""
    items = Crawl.read(spark, tables_dir).numbered_items
    return items.where(F.col("reason").isNull()).select(
        "page_id", "item_no", "title", "price_gbp", "rating", "availability", "detail_url", "source_page"
    )


def listing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing items that failed to parse, with page URL and reason."""
    items = Crawl.read(spark, tables_dir).numbered_items
    return items.where(F.col("reason").isNotNull()).select(
        "page_id", "item_no", F.col("source_page").alias("url"), "reason"
    )


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail page's product table as (attribute, value) rows."""
    fields = Crawl.read(spark, tables_dir).detail_page_fields
    return fields.where(F.col("table_error").isNull()).select(
        "page_id", F.explode("attributes").alias("kv")
    ).select("page_id", "kv.attribute", "kv.value")


def product_table_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail pages whose product table has rows without th or td, which ``product_attributes`` leaves out."""
    pages = Crawl.read(spark, tables_dir).usable_pages.where(F.col("url").rlike(DETAIL_URL))
    bad = count_incomplete_rows(pages).where(F.col("bad_rows") > 0)
    return pages.select("page_id", "url", "crawl_date").join(bad, "page_id")


def product_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail page's description paragraph, '' when absent."""
    return Crawl.read(spark, tables_dir).detail_page_fields.select("page_id", "description")


def breadcrumb_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail page's category: its last linked breadcrumb, else 'Unknown'."""
    return Crawl.read(spark, tables_dir).detail_page_fields.select("page_id", "category")


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every usable page, resolved against the page URL."""
    crawl = Crawl.read(spark, tables_dir)
    return extract_links(crawl.usable_pages)


def listing_detail_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing item with the page id of its detail page on the same crawl day."""
    crawl = Crawl.read(spark, tables_dir)
    items = crawl.numbered_items.where(F.col("reason").isNull()).select("page_id", "item_no", "crawl_date", "detail_url")
    return crawl.items_with_detail(items).select("page_id", "item_no", "crawl_date", "detail_url", "detail_page_id")


def parse_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing item completed with its detail page into a 16-column web record."""
    crawl = Crawl.read(spark, tables_dir)
    items = crawl.numbered_items.where(F.col("reason").isNull()).drop("reason")
    built = crawl.complete(items)
    return built.where(F.col("reason").isNull()).select(
        "page_id", "item_no", "title", "price_gbp", "rating", "availability", "availability_count",
        "category", "upc", "product_type", "price_excl_tax_gbp", "price_incl_tax_gbp", "tax_gbp",
        "num_reviews", "description", "product_page_url", "source_page", "ingestion_date",
    )


def land_records(records: DataFrame, days: list[dt.date], bronze: str) -> DataFrame:
    """Land web records as one JSON Lines snapshot per day, replacing only ``days``; return them read back."""
    fields = WEB_RECORD.fieldNames()
    replace_json_days(cut_lineage(records.select(*fields)), bronze, "books_web", days)
    if not days:
        return records.select(*fields).limit(0)
    return records.sparkSession.read.schema(WEB_RECORD).json([day_path(bronze, "books_web", day) for day in days])


def web_extract(spark: SparkSession, tables_dir: str, bronze: str | None = None) -> DataFrame:
    """The two-level crawl over stored pages: the web records of every crawl day, landed and read back."""
    crawl = Crawl.read(spark, tables_dir).parsed()
    return land_records(crawl.extracted, crawl.crawl_days, bronze or new_work_dir(spark, "bronze"))


def web_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the crawl could not complete, with URL and reason."""
    return Crawl.read(spark, tables_dir).parsed().extract_quarantine()


def crawl_pagination_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and crawl day, the last listing page that answered 200, against the number planned."""
    crawl = Crawl.read(spark, tables_dir)
    days = F.array(*map(F.lit, crawl.crawl_days)).cast("array<date>")
    grid = crawl.sites.select("site_id", "base_url", "max_pages", F.explode(days).alias("crawl_date"))
    # Every number that a URL may have in place of the 1 of its shop's first URL.
    found = F.regexp_extract_all("url", F.lit(r"page-([1-9][0-9]*)\.html"), F.lit(1))
    answered = crawl.pages.where("http_status = 200").select("url", "crawl_date").distinct()
    numbered = answered.withColumn("n", F.explode(F.array_union(F.array(F.lit("1")), found)))
    page = lambda n: F.concat(F.lit("page-"), n, F.lit(".html"))
    first = numbered.withColumn("base_url", F.replace("url", page(F.col("n")), F.lit("page-1.html")))
    own = first.where(F.replace("base_url", F.lit("page-1.html"), page(F.col("n"))) == F.col("url"))
    last = own.groupBy("base_url", "crawl_date").agg(F.max(F.col("n").try_cast("bigint")).alias("last_page"))
    counted = grid.join(last, ["base_url", "crawl_date"], "left").withColumn("last_page", F.coalesce("last_page", F.lit(0).cast("bigint")))
    return counted.select("site_id", "crawl_date", "max_pages", "last_page", (F.col("max_pages") - F.col("last_page")).alias("spare_pages"))


def crawl_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and crawl day: fetches, failures, retried URLs, first/last fetch and late fetches."""
    pages = read_table(spark, tables_dir, "crawled_pages")
    failed = (F.col("http_status") != 200) | F.col("html").isNull()
    per_url = pages.groupBy("site_id", "crawl_date", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.when(utc_date(F.col("fetched_at")) > F.col("crawl_date"), 1)).alias("late"),
    )
    return per_url.groupBy("site_id", "crawl_date").agg(
        F.sum("n").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.count(F.when(F.col("n") > 1, 1)).alias("retried_urls"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.sum("late").alias("late"),
    )


def crawl_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and crawl day: listing URLs, pages found, items found, completed and failed."""
    crawl = Crawl.read(spark, tables_dir).parsed()
    targets = crawl.listing_targets()
    grid = targets.groupBy("site_id", "crawl_date").agg(F.count(F.lit(1)).alias("listing_urls"))
    sites_days = crawl.sites.select("site_id").withColumn(
        "crawl_date", F.explode(F.array(*[F.lit(d) for d in crawl.crawl_days]))
    )
    found = targets.join(crawl.chosen, ["url", "crawl_date"], "inner")
    ok = found.groupBy("site_id", "crawl_date").agg(F.count(F.lit(1)).alias("listing_ok"))
    items = (
        found.select("site_id", "crawl_date", "page_id")
        .join(crawl.listing_items.select("page_id", "item_no"), "page_id")
        .groupBy("site_id", "crawl_date")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    records = crawl.extracted.groupBy("site_id", F.col("ingestion_date").alias("crawl_date")).agg(
        F.count(F.lit(1)).alias("records")
    )
    out = sites_days
    for part in (grid, ok, items, records):
        out = out.join(part, ["site_id", "crawl_date"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "site_id", "crawl_date",
        F.coalesce("listing_urls", zero).alias("listing_urls"),
        F.coalesce("listing_ok", zero).alias("listing_ok"),
        F.coalesce("items", zero).alias("items"),
        F.coalesce("records", zero).alias("records"),
        (F.coalesce("items", zero) - F.coalesce("records", zero)).alias("failed"),
    )


def stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl day and shop host: items, in-stock items, known units and unknown counts."""
    recs = Crawl.read(spark, tables_dir).parsed().extracted
    return recs.groupBy("ingestion_date", url_host("product_page_url").alias("host")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("availability").startswith("In stock"), 1)).alias("in_stock"),
        F.coalesce(F.sum("availability_count"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.when(F.col("availability_count").isNull(), 1)).alias("unknown_units"),
    )


def price_tax_consistency(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Crawled records whose listing price, net and gross prices and tax disagree."""
    recs = Crawl.read(spark, tables_dir).parsed().extracted
    tax_bad = F.abs(F.col("price_incl_tax_gbp") - (F.col("price_excl_tax_gbp") + F.col("tax_gbp"))) > tolerance
    listing_bad = F.abs(F.col("price_gbp") - F.col("price_excl_tax_gbp")) > tolerance
    flagged = recs.select(
        "page_id", "item_no", "upc", "product_page_url", "ingestion_date", "price_gbp",
        "price_excl_tax_gbp", "price_incl_tax_gbp", "tax_gbp",
        F.coalesce(tax_bad, F.lit(False)).alias("tax_mismatch"),
        F.coalesce(listing_bad, F.lit(False)).alias("listing_mismatch"),
    )
    return flagged.where(F.col("tax_mismatch") | F.col("listing_mismatch"))


def _previous_day_map(days: list[dt.date], spark: SparkSession) -> DataFrame:
    """(prev_date, crawl_date) pairs of consecutive days."""
    pairs = list(zip(days, days[1:]))
    return spark.createDataFrame(pairs, "prev_date date, crawl_date date")


def web_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that appeared, dropped out, or changed price or stock between crawl days."""
    crawl = Crawl.read(spark, tables_dir).parsed()
    recs = crawl.extracted
    daily = keep_first(recs, ["product_page_url", "ingestion_date"], asc("page_id", "item_no")).select(
        "product_page_url", F.col("ingestion_date").alias("crawl_date"), "price_gbp", "availability",
        "availability_count",
    )
    day_map = _previous_day_map(crawl.crawl_days, spark)
    cur = daily.join(F.broadcast(day_map), "crawl_date")
    prev = daily.withColumnRenamed("crawl_date", "prev_date").join(F.broadcast(day_map), "prev_date")
    c = cur.select("product_page_url", "crawl_date", *[F.col(x).alias("n_" + x) for x in ("price_gbp", "availability", "availability_count")], F.lit(True).alias("on_d"))
    p = prev.select("product_page_url", "crawl_date", *[F.col(x).alias("o_" + x) for x in ("price_gbp", "availability", "availability_count")], F.lit(True).alias("on_p"))
    both = c.join(p, ["product_page_url", "crawl_date"], "full")
    changed = (
        ~F.col("n_price_gbp").eqNullSafe(F.col("o_price_gbp"))
        | ~F.col("n_availability").eqNullSafe(F.col("o_availability"))
        | ~F.col("n_availability_count").eqNullSafe(F.col("o_availability_count"))
    )
    change = (
        F.when(F.col("on_p").isNull(), F.lit("new"))
        .when(F.col("on_d").isNull(), F.lit("dropped"))
        .when(changed, F.lit("changed"))
    )
    return both.select(
        F.col("crawl_date").alias("ingestion_date"), "product_page_url", change.alias("change"),
        F.col("o_price_gbp").alias("old_price"), F.col("n_price_gbp").alias("new_price"),
    ).where(F.col("change").isNotNull())


def page_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that appeared, went, changed or stayed the same between consecutive crawl days."""
    crawl = Crawl.read(spark, tables_dir)
    digests = crawl.pages.select("page_id", F.sha2(F.col("html"), 256).alias("digest"), F.length("html").alias("size"))
    page = crawl.chosen.join(digests, "page_id").select("url", "crawl_date", "digest", "size")
    day_map = _previous_day_map(crawl.crawl_days, spark)
    cur = page.join(F.broadcast(day_map), "crawl_date").select("url", "crawl_date", F.col("digest").alias("d_new"), F.col("size").alias("s_new"))
    prev = (
        page.withColumnRenamed("crawl_date", "prev_date")
        .join(F.broadcast(day_map), "prev_date")
        .select("url", "crawl_date", F.col("digest").alias("d_old"), F.col("size").alias("s_old"))
    )
    both = cur.join(prev, ["url", "crawl_date"], "full")
    change = (
        F.when(F.col("d_old").isNull(), F.lit("new"))
        .when(F.col("d_new").isNull(), F.lit("gone"))
        .when((F.col("d_new") == F.col("d_old")) & (F.col("s_new") == F.col("s_old")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("url", "crawl_date", change.alias("change"))


def crawl_resume(spark: SparkSession, tables_dir: str, crawl_day: str | dt.date | None = None) -> DataFrame:
    """Listing and detail URLs of a crawl day still lacking a usable page."""
    crawl = Crawl.read(spark, tables_dir)
    day = as_date(crawl_day) or max(crawl.crawl_days)
    crawl = crawl.of_day(day)
    done = crawl.usable_pages.select("url").distinct()
    targets = listing_urls(crawl.sites)
    listing_todo = targets.join(done, "url", "left_anti").groupBy("url").agg(F.min("site_id").alias("site_id"))
    done_listings = targets.join(done, "url", "left_semi").select("url", "site_id")
    items = crawl.listing_items.where(F.col("reason").isNull())
    detail = (
        items.select(F.col("source_page").alias("url"), "detail_url")
        .join(done_listings, "url")
        .select(F.col("detail_url").alias("url"), "site_id")
        .join(done, "url", "left_anti")
        .join(listing_todo.select("url"), "url", "left_anti")
        .groupBy("url")
        .agg(F.min("site_id").alias("site_id"))
    )
    return listing_todo.select("url", F.lit("listing").alias("kind"), "site_id").unionByName(
        detail.select("url", F.lit("detail").alias("kind"), "site_id")
    )


def next_pages(frontier: DataFrame, edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Pages that the frontier links to and that were not reached before.

    Both joins shuffle by page: a search takes many rounds, and broadcasting
    the pages reached so far in each would send them all through the driver
    again and again.
    """
    linked = edges.join(frontier.select(F.col("url").alias("src"), "crawl_date").hint("shuffle_hash"), ["src", "crawl_date"])
    return (
        linked.select(F.col("dst").alias("url"), "crawl_date")
        .distinct()
        .join(reached.hint("merge"), ["url", "crawl_date"], "left_anti")
    )


def crawl_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each crawl day reaches from the shops' first listing pages, with link depth.

    Breadth-first search as iterated joins: each round joins the frontier
    to the link edges and keeps URLs not reached before, until a round finds
    none. The edge table is materialised once, partitioned by source page, so
    rounds don't shuffle it; each round stores only the pages that it newly
    reached.
    """
    crawl = Crawl.read(spark, tables_dir)
    chosen = crawl.chosen
    links = extract_links(crawl.usable_pages).select("page_id", F.regexp_replace("url", "#.*$", "").alias("dst"))
    src = chosen.select("page_id", F.col("url").alias("src"), "crawl_date")
    edges = (
        links.join(src, "page_id")
        .join(chosen.select(F.col("url").alias("dst"), "crawl_date"), ["dst", "crawl_date"], "left_semi")
        .select("src", "dst", "crawl_date")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "crawl_date")
        .distinct()
    )
    edges = cut_lineage(edges)
    seeds = (
        crawl.sites.where(F.col("max_pages") >= 1)
        .select(F.col("base_url").alias("url"))
        .join(chosen.select("url", "crawl_date"), "url")
        .distinct()
    )
    found, depth = new_work_dir(spark, "reached"), 0
    seeds.write.parquet(f"{found}/depth=0")
    while True:
        reached = spark.read.schema("url string, crawl_date date, depth int").parquet(found)
        frontier = reached.where(F.col("depth") == depth)
        if frontier.isEmpty():
            return reached
        step = next_pages(frontier, edges, reached)
        depth += 1
        step.write.parquet(f"{found}/depth={depth}")


# Reference SQL (DuckDB dialect) for the queries that need no HTML parsing.
CATALOG_URLS_SQL = """
SELECT site_id, CAST(n AS INTEGER) AS page_no, replace(base_url, 'page-1.html', 'page-' || n || '.html') AS url
FROM catalog_sites, range(1, CASE WHEN max_pages >= 1 THEN max_pages + 1 ELSE 1 END) t(n)
"""

CRAWL_FETCH_LATEST_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url, crawl_date ORDER BY fetched_at DESC, page_id DESC) AS last_rn,
         row_number() OVER (PARTITION BY url, crawl_date
                            ORDER BY (http_status = 200 AND html IS NOT NULL) DESC, fetched_at DESC, page_id DESC) AS ok_rn,
         count(*) OVER (PARTITION BY url, crawl_date) AS attempts
  FROM crawled_pages
)
SELECT l.url, l.crawl_date, l.attempts, l.http_status AS last_status,
       CASE WHEN o.http_status = 200 AND o.html IS NOT NULL THEN o.page_id END AS page_id,
       CASE WHEN o.http_status = 200 AND o.html IS NOT NULL
            THEN CAST(timezone('UTC', o.fetched_at) AS DATE) > o.crawl_date END AS late
FROM ranked l JOIN ranked o ON l.url = o.url AND l.crawl_date = o.crawl_date AND o.ok_rn = 1
WHERE l.last_rn = 1
"""

CRAWL_FETCH_REPORT_SQL = """
WITH u AS (SELECT site_id, crawl_date, url, count(*) AS n FROM crawled_pages GROUP BY ALL)
SELECT p.site_id, p.crawl_date, count(*) AS fetches,
       count(*) FILTER (WHERE http_status <> 200 OR html IS NULL) AS failed,
       (SELECT count(*) FROM u WHERE u.site_id = p.site_id AND u.crawl_date = p.crawl_date AND n > 1) AS retried_urls,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) > crawl_date) AS late
FROM crawled_pages p GROUP BY p.site_id, p.crawl_date
"""

PAGE_CHANGE_DETECTION_SQL = """
WITH pick AS (
  SELECT url, crawl_date, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url, crawl_date ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawled_pages WHERE http_status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
days AS (SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS prev_date
         FROM (SELECT DISTINCT crawl_date FROM crawled_pages)),
pairs AS (
  SELECT d.crawl_date, d.prev_date, u.url FROM days d, (SELECT DISTINCT url FROM pick) u WHERE d.prev_date IS NOT NULL
)
SELECT p.url, p.crawl_date,
       CASE WHEN o.html IS NULL THEN 'new' WHEN n.html IS NULL THEN 'gone'
            WHEN n.html = o.html THEN 'same' ELSE 'changed' END AS change
FROM pairs p
LEFT JOIN pick n ON n.url = p.url AND n.crawl_date = p.crawl_date
LEFT JOIN pick o ON o.url = p.url AND o.crawl_date = p.prev_date
WHERE n.html IS NOT NULL OR o.html IS NOT NULL
"""


def page_fetch(spark: SparkSession, tables_dir: str, timeout: float = 20.0, on_error: str = "quarantine") -> DataFrame:
    """Fetch every shop's listing URLs over HTTP once, store the answers, and return status, body and error per URL."""
    urls = listing_urls(read_table(spark, tables_dir, "catalog_sites"))
    path = new_work_dir(spark, "fetched-pages")
    fetch_pages(urls, timeout=timeout, on_error=on_error).write.parquet(path)
    return spark.read.schema(FETCH_SCHEMA).parquet(path)
