"""Text helpers that Spark has no built-in for, run as Arrow-batched UDFs.

Unicode NFKC normalisation with full case folding, and RFC 3986 reference
resolution, are small per-value helpers; the surrounding joins, grouping and
filters stay in Spark.
"""

from __future__ import annotations

import unicodedata
from urllib.parse import urljoin

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NOT_ALNUM = regex.compile(r"[^\p{L}\p{N}]+")


def normalize_title_text(s: str | None) -> str | None:
    """NFKC, case-folded, each run of non letters/digits one space, stripped."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s).casefold()
    return _NOT_ALNUM.sub(" ", s).strip(" ")


def fold_key_text(s: str | None) -> str | None:
    """Surrounding whitespace removed, then Unicode case folding."""
    if s is None:
        return None
    return s.strip().casefold()


def resolve_url_text(base: str | None, href: str | None) -> str | None:
    if base is None:
        return None
    if href is None:
        return base
    try:
        return urljoin(base, href)
    except ValueError:  # such as an unfinished IPv6 host: the link stays as written
        return href


@F.pandas_udf(T.StringType())
def normalize_title(s: pd.Series) -> pd.Series:
    """Column form of :func:`normalize_title_text`."""
    return s.map(normalize_title_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_key(s: pd.Series) -> pd.Series:
    """Column form of :func:`fold_key_text`."""
    return s.map(fold_key_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """Resolve ``href`` against ``base`` (RFC 3986); a NULL href gives the base."""
    return pd.Series([resolve_url_text(b, h) for b, h in zip(base, href)], dtype=object)


def trigram_set(norm: Column) -> Column:
    """Distinct 3-character substrings of a normalised title.

    A title shorter than three characters gives the set holding itself; an
    empty title gives an empty set.
    """
    n = F.length(norm)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(norm, i, 3))
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(grams))
