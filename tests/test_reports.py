"""Reports without reference SQL, checked against direct Python computations."""

from __future__ import annotations

import collections


from foliolake.functions.text import fold_key_text
from foliolake.plans import book_reports, classify, web
from foliolake.plans.books import BOOKS_CURATED_SQL
from tests.conftest import duck


def test_unmatched_publishers(spark, mid_dir):
    con = duck(mid_dir)
    meta = con.execute("SELECT publisher FROM books_metadata WHERE publisher IS NOT NULL").fetchall()
    known = {r[0] for r in con.execute("SELECT publisher FROM publisher_metadata WHERE publisher IS NOT NULL").fetchall()}
    folded = {fold_key_text(k) for k in known}
    counts = collections.Counter(p for (p,) in meta)
    want = {(p, n, fold_key_text(p) in folded) for p, n in counts.items() if p not in known}
    got = {tuple(r) for r in book_reports.unmatched_publishers(spark, mid_dir).collect()}
    assert got == want


def test_publisher_name_variants(spark, mid_dir):
    con = duck(mid_dir)
    csv = collections.Counter(p for (p,) in con.execute("SELECT publisher FROM books_raw WHERE publisher IS NOT NULL").fetchall())
    lookup = collections.Counter(p for (p,) in con.execute("SELECT publisher FROM publisher_metadata WHERE publisher IS NOT NULL").fetchall())
    names = collections.defaultdict(set)
    for n in set(csv) | set(lookup):
        names[fold_key_text(n)].add(n)
    want = {
        (k, tuple(sorted(v)), sum(csv[n] for n in v), sum(lookup[n] for n in v))
        for k, v in names.items() if len(v) >= 2
    }
    got = {(r[0], tuple(r[1]), r[2], r[3]) for r in book_reports.publisher_name_variants(spark, mid_dir).collect()}
    assert got == want and want


def test_books_publisher_mismatch(spark, mid_dir):
    con = duck(mid_dir)
    curated = con.execute(f"SELECT isbn, publisher FROM ({BOOKS_CURATED_SQL}) WHERE isbn IS NOT NULL AND publisher <> 'Unknown'").fetchall()
    sql = collections.defaultdict(set)
    for i, p in con.execute("SELECT isbn, publisher FROM books_metadata WHERE isbn IS NOT NULL AND publisher IS NOT NULL").fetchall():
        sql[i].add(p)
    want = set()
    for isbn, pub in curated:
        if sql.get(isbn) and pub not in sql[isbn]:
            want.add((isbn, pub, tuple(sorted(sql[isbn])), any(fold_key_text(p) == fold_key_text(pub) for p in sql[isbn])))
    got = {(r[0], r[1], tuple(r[2]), r[3]) for r in book_reports.books_publisher_mismatch(spark, mid_dir).collect()}
    assert got == want and want


def test_approx_distinct_isbns_within_bound(spark, mid_dir):
    exact = dict(duck(mid_dir).execute("SELECT ingestion_date, count(DISTINCT isbn) FROM books_raw GROUP BY 1").fetchall())
    for r in book_reports.approx_distinct_isbns(spark, mid_dir).collect():
        assert abs(r["est_isbns"] - exact[r["ingestion_date"]]) <= 0.05 * exact[r["ingestion_date"]]


def test_approx_heavy_publishers(spark, mid_dir):
    con = duck(mid_dir)
    n = con.execute("SELECT count(*) FROM books_raw").fetchone()[0]
    counts = dict(con.execute("SELECT publisher, count(*) FROM books_raw WHERE publisher IS NOT NULL GROUP BY 1").fetchall())
    got = {r["publisher"]: r["est_rows"] for r in book_reports.approx_heavy_publishers(spark, mid_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(est - counts[p]) <= 0.001 * n for p, est in got.items())


def test_approx_price_quantiles_rank_error(spark, mid_dir):
    latest = web.web_latest_by_upc(spark, mid_dir).where("price_gbp IS NOT NULL").select("category", "price_gbp").collect()
    by_cat = collections.defaultdict(list)
    for r in latest:
        by_cat[r["category"]].append(r["price_gbp"])
    for r in web.approx_price_quantiles(spark, mid_dir).collect():
        prices = sorted(by_cat[r["category"]])
        n = len(prices)
        assert r["products"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = next(i for i, p in enumerate(prices, 1) if i >= q * n)
            ranks = [i for i, p in enumerate(prices, 1) if p == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_isbn_duplicate_books_groups_spellings(spark, tmp_path):
    from tests.tables import write_tables
    import datetime as dt

    day = dt.date(2026, 5, 7)
    # Made-up books: one ISBN in three spellings, plus an unrelated valid ISBN.
    raw = [(i, t, "A", "2000", "P", None, None, None, day) for i, t in
           [("0306406152", "T1"), ("0-306-40615-2", "T2"), ("9780306406157", "T1"), ("0306406153", "X"), ("9780306406157", "T1")]]
    folder = write_tables(spark, str(tmp_path), books_raw=raw, books_metadata=[], publisher_metadata=[])
    got = [tuple(r) for r in book_reports.isbn_duplicate_books(spark, folder).collect()]
    assert got == [("9780306406157", ["0-306-40615-2", "0306406152", "9780306406157"], 2)]


def test_category_classifier_learns_a_signal(spark, tmp_path):
    import datetime as dt
    import random

    from tests.tables import write_tables

    rng = random.Random(7)
    topics = {"Poetry": ["verse", "rhyme", "sonnet"], "History": ["empire", "war", "king"], "Travel": ["road", "map", "sea"]}
    lines, n = [], 0
    for cat, words in topics.items():
        for _ in range(60):
            n += 1
            title = " ".join(rng.choice(words) for _ in range(3))
            lines.append(("f.jsonl", n, dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc),
                          f'{{"title": "{title}", "category": "{cat}", "upc": "u{n}", "description": "about {words[0]}", "ingestion_date": "2026-04-08"}}'))
    folder = write_tables(spark, str(tmp_path), web_bronze_lines=lines)
    accuracy, baseline = classify.holdout_accuracy(spark, folder)
    assert accuracy > 0.9 > baseline
