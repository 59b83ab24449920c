"""ISBN validation and conversion to the canonical 13-digit form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_isbn(c: Column) -> Column:
    """Spaces and hyphens removed, a final 'x' upper-cased."""
    return F.regexp_replace(F.regexp_replace(c, r"[ \-]", ""), r"x$", "X")


def _digit(s: Column, pos: Column) -> Column:
    ch = F.substring(s, pos, 1)
    return F.when(ch == "X", F.lit(10)).otherwise(ch.cast("int"))


def isbn13(c: Column) -> Column:
    """The ISBN-13 of a valid ISBN-10 or ISBN-13, else NULL."""
    s = clean_isbn(c)
    is10 = s.rlike(r"^[0-9]{9}[0-9X]\z")
    is13 = s.rlike(r"^[0-9]{13}\z")
    sum10 = F.aggregate(
        F.sequence(F.lit(1), F.lit(10)), F.lit(0),
        lambda acc, i: acc + (F.lit(11) - i) * _digit(s, i),
    )
    sum13 = F.aggregate(
        F.sequence(F.lit(1), F.lit(13)), F.lit(0),
        lambda acc, i: acc + F.when(i % 2 == 1, 1).otherwise(3) * F.substring(s, i, 1).cast("int"),
    )
    body = F.concat(F.lit("978"), F.substring(s, 1, 9))
    body_sum = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)), F.lit(0),
        lambda acc, i: acc + F.when(i % 2 == 1, 1).otherwise(3) * F.substring(body, i, 1).cast("int"),
    )
    check = ((F.lit(10) - body_sum % 10) % 10).cast("string")
    return (
        F.when(is13 & (sum13 % 10 == 0), s)
        .when(is10 & (sum10 % 11 == 0), F.concat(body, check))
    )
