"""Column functions against the expected values of each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foliolake import functions as fn
from foliolake.functions.text import normalize_title_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, year",
    [("2000", 2000), ("1999", 1999), (" 1998 ", 1998), ("+1987", 1987), ("2027", 2027), (None, None),
     ("abc", None), ("0", None), ("2028", None), ("2050", None), ("-5", None), ("2001.0", None),
     ("n/a", None), ("Larkspur & Vane", None), ("99999999999", None)],
)
def test_normalize_year(spark, text, year):
    assert one(spark, lambda c: fn.normalize_year(c, 2027), text) == year


@pytest.mark.parametrize(
    "text, price",
    [("Â8.05", 8.05), ("£9.37", 9.37), ("Â£640.02", 640.02), ("-3.50", 3.5), ("1,234.50", 1234.5),
     ("12,50", 1250.0), ("N/A", None), ("", None), ("1.2.3", None), (None, None)],
)
def test_parse_price(spark, text, price):
    assert one(spark, fn.parse_price, text) == price


@pytest.mark.parametrize(
    "text, n",
    [("Shelf 4 (417 available)", 417), ("In stock", None), ("(0 available)", 0), ("(3\tavailable)", 3),
     ("(3 Available)", None), (None, None)],
)
def test_availability_count(spark, text, n):
    assert one(spark, fn.availability_count, text) == n


@pytest.mark.parametrize(
    "tokens, rating",
    [(["star-rating", "Three"], "Three"), (["star-rating"], "Unknown"), (["Four", "star-rating"], "Four"),
     (["three", "star-rating"], "Unknown"), (["star-rating", "Two", "Five"], "Two"), ([], "Unknown")],
)
def test_rating_from_classes(spark, tokens, rating):
    assert one(spark, fn.rating_from_classes, tokens, "array<string>") == rating


@pytest.mark.parametrize(
    "text, n", [("3.9", 3), ("-3.9", -3), ("12", 12), (" 7 ", 7), ("abc", 0), ("12d", 0), (None, 0), ("nan", 0), ("1e3", 1000)]
)
def test_lenient_count(spark, text, n):
    assert one(spark, fn.lenient_count, text) == n


@pytest.mark.parametrize(
    "value, name",
    [("Hart/Lowe Maps", "Hart_Lowe Maps"), (None, "Unknown"), ("...", "Unknown"), ("a<>:b", "a_b"),
     ("a .", "a "), ("  x.. ", "x"), ("a/b", "a_b"), ("a:b", "a_b"), ("", "Unknown"), ('q"|?*z', "q_z")],
)
def test_sanitize_partition_value(spark, value, name):
    assert one(spark, fn.sanitize_partition_value, value) == name


def test_strip_unicode(spark):
    assert one(spark, fn.strip_unicode, "  a b　\n") == "a b"


def _isbn13_python(raw: str | None) -> str | None:
    """A direct implementation of the check-digit rules, for comparison."""
    if raw is None:
        return None
    s = raw.replace(" ", "").replace("-", "")
    if s.endswith("x"):
        s = s[:-1] + "X"
    if len(s) == 13 and s.isdigit():
        return s if sum((1 if i % 2 == 0 else 3) * int(c) for i, c in enumerate(s)) % 10 == 0 else None
    if len(s) == 10 and s[:9].isdigit() and (s[9].isdigit() or s[9] == "X"):
        digits = [int(c) for c in s[:9]] + [10 if s[9] == "X" else int(s[9])]
        if sum((10 - i) * d for i, d in enumerate(digits)) % 11 != 0:
            return None
        body = "978" + s[:9]
        check = (10 - sum((1 if i % 2 == 0 else 3) * int(c) for i, c in enumerate(body)) % 10) % 10
        return body + str(check)
    return None


def test_isbn13_matches_python_rules(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/books_raw.parquet").select("isbn").distinct()
    extra = spark.createDataFrame(
        [(" 000624713X",), ("0-306-40615-2",), ("0306406152",), ("0306406153",), ("9780306406157",),
         ("978-0-306-40615-7",), ("123456789x",), ("12345",), ("",), (None,), ("97803064061570",)],
        "isbn string",
    )
    rows = raw.unionByName(extra).select("isbn", fn.isbn13(F.col("isbn")).alias("isbn13")).collect()
    assert len(rows) > 100
    for r in rows:
        assert r["isbn13"] == _isbn13_python(r["isbn"]), r


@pytest.mark.parametrize(
    "title, norm",
    [("The  Book!", "the book"), ("Straße", "strasse"), ("Ｆｕｌｌ width", "full width"), ("  --  ", ""),
     ("Café", "café"), ("Café", "café"), ("a&b, c", "a b c"), ("ÀB 12", "àb 12")],
)
def test_normalize_title(title, norm):
    assert normalize_title_text(title) == norm


def test_normalize_title_column(spark):
    got = spark.createDataFrame([("The  Book!",), (None,)], "t string").select(fn.normalize_title("t")).collect()
    assert [r[0] for r in got] == ["the book", None]


@pytest.mark.parametrize(
    "norm, grams",
    [("abcd", {"abc", "bcd"}), ("ab", {"ab"}), ("a", {"a"}), ("", set()), ("aaaa", {"aaa"})],
)
def test_trigram_set(spark, norm, grams):
    got = one(spark, fn.trigram_set, norm)
    assert set(got) == grams and len(got) == len(grams)


def test_resolve_url(spark):
    df = spark.createDataFrame(
        [("http://example/a/b/page-1.html", "../../../book-a/index.html"),
         ("http://example/page-1.html", None),
         ("http://example/x/y.html", "z.html#frag")],
        "base string, href string",
    )
    got = [r[0] for r in df.select(fn.resolve_url("base", "href")).collect()]
    assert got == ["http://example/book-a/index.html", "http://example/page-1.html", "http://example/x/z.html#frag"]
