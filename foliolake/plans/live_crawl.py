"""A day's crawl of the shops in two rounds: listing pages first, then the pages of the items they list.

Each round's answers are stored before anything is taken from them, so a page
is never fetched twice for one run, and what was answered can be looked up
later. Under the crawl folder, ``answers`` and ``quarantine`` hold one folder
per crawl day. Running a day again replaces that day alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.plans.crawl import Crawl, land_records, listing_urls, parse_listing, usable
from foliolake.sources.http import fetch_pages

ANSWERS = "page_id bigint, url string, kind string, http_status int, html string, error string, fetched_at timestamp"


def crawl_shops(
    sites: DataFrame, day: dt.date, crawl_root: str, bronze: str, fetch: Callable[[DataFrame], DataFrame] = fetch_pages
) -> DataFrame:
    """Crawl all shops for ``day``, land its web records, and return the stored answers.

    ``sites`` is the crawl configuration. ``fetch`` takes distinct URLs
    (column ``url``) and answers each with (url, http_status, html, error,
    fetched_at); by default over HTTP, with 20 seconds for each request.
    Failed requests are stored like all others and never end the crawl.

    The answers are (url, kind, http_status, html), one row per requested URL;
    ``kind`` is 'listing' or 'detail', and a URL that is both counts as
    listing. Requests that failed and items that could not be completed are in
    ``<crawl_root>/quarantine/crawl_date=<day>`` as (url, reason). Records go
    to ``<bronze>/books_web`` as JSON Lines.
    """
    spark = sites.sparkSession
    folder = f"{crawl_root.rstrip('/')}/answers/crawl_date={day.isoformat()}"

    def store(urls: DataFrame, kind: str, first_id: int) -> DataFrame:
        path = f"{folder}/round={kind}"
        answers = fetch(urls).select(
            (F.monotonically_increasing_id() * 2 + first_id).alias("page_id"), "url", F.lit(kind).alias("kind"),
            "http_status", "html", "error", "fetched_at",
        )
        answers.write.mode("overwrite").parquet(path)
        return spark.read.schema(ANSWERS).parquet(path)

    as_pages = lambda answers: answers.withColumns({"crawl_date": F.lit(day), "site_id": F.lit(None).cast("bigint")})
    listing = store(listing_urls(sites).select("url").distinct(), "listing", 0)
    pages = as_pages(listing)
    items = parse_listing(pages.where(usable(pages))).where(F.col("reason").isNull())
    wanted = items.select(F.col("detail_url").alias("url")).where("url IS NOT NULL").distinct()
    detail = store(wanted.join(listing.select("url"), "url", "left_anti"), "detail", 1)

    answers = listing.unionByName(detail)
    crawl = Crawl(sites, as_pages(answers)).parsed()
    land_records(crawl.extracted, [day], bronze)
    status = F.concat(F.lit("answered "), F.coalesce(F.col("http_status").cast("string"), F.lit("nothing")))
    failed = answers.where(~F.coalesce(usable(answers), F.lit(False))).select("url", F.coalesce("error", status).alias("reason"))
    quarantine = failed.unionByName(crawl.extract_quarantine().select("url", "reason")).distinct()
    quarantine.write.mode("overwrite").parquet(f"{crawl_root.rstrip('/')}/quarantine/crawl_date={day.isoformat()}")
    return answers.select("url", "kind", "http_status", "html")
