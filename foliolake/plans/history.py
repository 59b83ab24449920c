"""Day-by-day history of the books: change feeds and versioned (SCD2) rows.

Each snapshot day's books are cleaned as in ``clean_books`` but deduplicated
per (ISBN, day). Consecutive days are paired with a small (previous day,
day) map, broadcast because it holds one row per snapshot day, so day-to-day
comparisons are equi-joins on (ISBN, day) instead of windows over all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.plans.books import VERSION_COLUMNS, clean_rows, one_row_per_isbn, resolve_run_date
from foliolake.workspace import read_table


def daily_books(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """One cleaned row per (ISBN, snapshot day), by the clean_books tie rule."""
    rows = clean_rows(raw, run_date.year + 1)
    return one_row_per_isbn(rows, extra_keys=("ingestion_date",))


def consecutive_days(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """(prev_date, ingestion_date) for each snapshot day after the first."""
    days = raw.select("ingestion_date").distinct()
    w = Window.orderBy("ingestion_date")
    # One row per snapshot day: a single ordered window over a few hundred rows.
    return days.select(F.lag("ingestion_date").over(w).alias("prev_date"), "ingestion_date").where(
        F.col("prev_date").isNotNull()
    )


def _attrs_differ(prefix_a: str, prefix_b: str) -> F.Column:
    cond = F.lit(False)
    for c in VERSION_COLUMNS:
        cond = cond | ~F.col(prefix_a + c).eqNullSafe(F.col(prefix_b + c))
    return cond


def books_daily_changes(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Per snapshot day: ISBNs new, removed or changed since the previous snapshot day."""
    raw = read_table(spark, tables_dir, "books_raw")
    daily = daily_books(raw, resolve_run_date(raw, run_date)).where(F.col("isbn").isNotNull())
    day_map = F.broadcast(consecutive_days(spark, raw))
    cur = daily.join(day_map, "ingestion_date").select(
        "isbn", "ingestion_date", *[F.col(c).alias("n_" + c) for c in VERSION_COLUMNS], F.lit(True).alias("_on_d")
    )
    prev = (
        daily.withColumnRenamed("ingestion_date", "prev_date")
        .join(day_map, "prev_date")
        .select("isbn", "ingestion_date", *[F.col(c).alias("o_" + c) for c in VERSION_COLUMNS], F.lit(True).alias("_on_p"))
    )
    both = cur.join(prev, ["isbn", "ingestion_date"], "full")
    change = (
        F.when(F.col("_on_p").isNull(), F.lit("new"))
        .when(F.col("_on_d").isNull(), F.lit("removed"))
        .when(_attrs_differ("n_", "o_"), F.lit("changed"))
    )
    return both.select("ingestion_date", "isbn", change.alias("change")).where(F.col("change").isNotNull())


def books_scd2_history(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Versions of each ISBN's cleaned attributes with validity dates and a current flag.

    Windows are per ISBN over its days present (at most one row per day),
    so a window never holds more than the number of snapshot days.
    """
    raw = read_table(spark, tables_dir, "books_raw")
    daily = daily_books(raw, resolve_run_date(raw, run_date)).where(F.col("isbn").isNotNull())
    w = Window.partitionBy("isbn").orderBy("ingestion_date")
    starts = F.lit(False)
    for c in VERSION_COLUMNS:
        starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("ingestion_date").over(w).isNull()
    marked = daily.withColumn("_start", (first | starts).cast("int"))
    numbered = marked.withColumn("version_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.where(F.col("_start") == 1).select(
        "isbn", F.col("version_no").cast("int").alias("version_no"), *VERSION_COLUMNS,
        F.col("ingestion_date").alias("valid_from"),
    )
    wv = Window.partitionBy("isbn").orderBy("version_no")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


_DAILY_CTE_TEMPLATE = """
daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn, ingestion_date ORDER BY {tie}) AS rn FROM clean
  ) WHERE rn = 1 AND isbn IS NOT NULL
)"""


def _daily_cte() -> str:
    from foliolake.plans.books import CLEAN_ROWS_CTE, TIE_ORDER_SQL

    return CLEAN_ROWS_CTE + "," + _DAILY_CTE_TEMPLATE.format(tie=TIE_ORDER_SQL)


_SAME = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in VERSION_COLUMNS)

BOOKS_DAILY_CHANGES_SQL = f"""
WITH {_daily_cte()},
days AS (SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS prev_date
         FROM (SELECT DISTINCT ingestion_date FROM books_raw)),
cur AS (SELECT d.*, days.prev_date FROM daily d JOIN days USING (ingestion_date) WHERE days.prev_date IS NOT NULL),
prv AS (SELECT d.*, days.ingestion_date AS next_date FROM daily d JOIN days ON d.ingestion_date = days.prev_date)
SELECT COALESCE(n.ingestion_date, o.next_date) AS ingestion_date, COALESCE(n.isbn, o.isbn) AS isbn,
       CASE WHEN o.isbn IS NULL THEN 'new' WHEN n.isbn IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur n FULL JOIN prv o ON n.isbn = o.isbn AND n.ingestion_date = o.next_date
WHERE o.isbn IS NULL OR n.isbn IS NULL OR NOT ({_SAME})
"""

_LAG_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in VERSION_COLUMNS)

BOOKS_SCD2_HISTORY_SQL = f"""
WITH {_daily_cte()},
m AS (SELECT *, CASE WHEN lag(ingestion_date) OVER w IS NULL OR NOT ({_LAG_SAME}) THEN 1 ELSE 0 END AS s
      FROM daily WINDOW w AS (PARTITION BY isbn ORDER BY ingestion_date)),
v AS (SELECT *, sum(s) OVER (PARTITION BY isbn ORDER BY ingestion_date ROWS UNBOUNDED PRECEDING) AS version_no FROM m)
SELECT isbn, CAST(version_no AS INTEGER) AS version_no, {", ".join(VERSION_COLUMNS)}, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY isbn ORDER BY version_no) AS valid_to,
       lead(ingestion_date) OVER (PARTITION BY isbn ORDER BY version_no) IS NULL AS is_current
FROM v WHERE s = 1
"""
