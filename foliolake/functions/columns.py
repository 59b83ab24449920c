"""Scalar Column -> Column functions built from Spark's native expressions.

Everything here stays inside whole-stage code generation; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words a star-rating class token may carry, lowest to highest.
RATING_WORDS = ["One", "Two", "Three", "Four", "Five"]

# Characters that may not appear in a partition directory name.
UNSAFE_PATH_CHARS = r'[<>:"/\\|?*]+'

# Unicode whitespace, as Python's str.strip() understands it.
UNICODE_SPACE = r"[\s\x1c-\x1f]"  # used with (?U): Java's Unicode White_Space plus the separators Python strips


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number: surrounding whitespace and one sign allowed.

    '2001.0', 'n/a' and numbers outside the int range give NULL.
    """
    digits = F.regexp_extract(_col(c), r"(?U)^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits).try_cast("int")


def normalize_year(c: Column | str, max_year: int) -> Column:
    """A publication year from 1 to ``max_year``, else NULL."""
    y = whole_number(c)
    return F.when(y.between(1, max_year), y).cast("int")


def fill_unknown(c: Column | str) -> Column:
    """NULL becomes 'Unknown'; every other value, '' included, is kept."""
    return F.coalesce(_col(c), F.lit("Unknown"))


def parse_price(c: Column | str) -> Column:
    """Digits and dots of a price text read as a double; NULL when unreadable.

    Signs, commas, currency symbols and mis-decoded prefixes vanish, so
    'Â£51.77' is 51.77 and '12,50' is 1250. Callers treat NULL from non-NULL
    text as a parse failure.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), kept).try_cast("double")


def availability_count(c: Column | str) -> Column:
    """N of the first '(N available)' in the text, else NULL."""
    n = F.regexp_extract(_col(c), r"(?U)\(([0-9]+)\s+available\)", 1)
    return F.when(n != "", n).try_cast("int")


def rating_from_classes(tokens: Column | str) -> Column:
    """First class token naming a rating word, else 'Unknown'."""
    words = F.filter(_col(tokens), lambda t: t.isin(*RATING_WORDS))
    return F.coalesce(F.try_element_at(words, F.lit(1)), F.lit("Unknown"))


def lenient_count(c: Column | str) -> Column:
    """A count from a number or numeric text, truncated toward zero; else 0."""
    text = F.trim(_col(c).cast("string"))
    number = text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    d = F.when(number, text.try_cast("double"))
    ok = d.isNotNull() & (F.abs(d) < 2.0**31)
    return F.coalesce(F.when(ok, d.cast("int")), F.lit(0)).cast("int")


def strict_int(c: Column | str) -> Column:
    """Integer text (surrounding whitespace and a sign allowed) or NULL."""
    return whole_number(c)


def sanitize_partition_value(c: Column | str) -> Column:
    """Make a value safe as a directory name.

    NULL -> 'Unknown'; each run of < > : " / \\ | ? * -> '_'; surrounding
    whitespace stripped; trailing dots removed; empty -> 'Unknown'.
    """
    v = F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("Unknown")), UNSAFE_PATH_CHARS, "_")
    v = strip_unicode(v)
    v = F.regexp_replace(v, r"\.+$", "")
    return F.when(v == "", F.lit("Unknown")).otherwise(v)


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace (Spark's trim removes only spaces)."""
    return F.regexp_replace(_col(c), rf"(?U)^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def attribute_or_default(attrs: Column | str, key: str, default: Column) -> Column:
    """Value of ``key`` in a map column, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(_col(attrs), F.lit(key)), default)


def url_host(c: Column | str) -> Column:
    """The part of a URL between '://' and the next '/'."""
    return F.regexp_extract(_col(c), r"://([^/]*)", 1)


def record_to_json(cols: list[str]) -> Column:
    """One ASCII-only JSON object per row, NULL fields written out."""
    return F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true", "dateFormat": "yyyy-MM-dd"},
    )


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULLs comparing equal to each other."""
    return ~a.eqNullSafe(b)
