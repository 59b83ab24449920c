"""Column functions: native expressions first, Arrow UDFs where Spark has none."""

from foliolake.functions.columns import (
    RATING_WORDS,
    attribute_or_default,
    availability_count,
    fill_unknown,
    lenient_count,
    normalize_year,
    null_safe_differs,
    parse_price,
    rating_from_classes,
    record_to_json,
    sanitize_partition_value,
    strict_int,
    strip_unicode,
    url_host,
    whole_number,
)
from foliolake.functions.isbn import clean_isbn, isbn13
from foliolake.functions.text import fold_key, normalize_title, resolve_url, trigram_set

__all__ = [
    "RATING_WORDS", "attribute_or_default", "availability_count", "fill_unknown",
    "lenient_count", "normalize_year", "null_safe_differs", "parse_price",
    "rating_from_classes", "record_to_json", "sanitize_partition_value", "strict_int",
    "strip_unicode", "url_host", "whole_number", "clean_isbn", "isbn13", "fold_key",
    "normalize_title", "resolve_url", "trigram_set",
]
