"""Typed records from landed JSON-lines rows, with malformed lines set apart.

Each line is parsed once into a VARIANT (native, no Python). A line is a
record when it is exactly one JSON object: the line is wrapped in an array,
followed by its own hash, and both must be read back, so truncated text,
arrays, bare values and trailing junk are all rejected. Fields are read with
the declared schema and an explicit type check, so a value of another JSON
type gives NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foliolake.functions import strip_unicode

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def latest_landing(lines: DataFrame) -> DataFrame:
    """Only rows of each file's latest landing, one row per (file, landing, line).

    The latest landing per file is a small aggregate joined back, so one huge
    file never lands in a single task.
    """
    latest = lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    kept = lines.join(latest, ["source_file", "landed_at"], "left_semi")
    return kept.dropDuplicates(["source_file", "line_no", "landed_at"])


def first_landing(lines: DataFrame) -> DataFrame:
    """Only rows of each file's earliest landing, one row per (file, landing, line)."""
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    kept = lines.join(first, ["source_file", "landed_at"], "left_semi")
    return kept.dropDuplicates(["source_file", "line_no", "landed_at"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``_obj`` (the parsed object, NULL if none) and ``_reason`` (why not).

    Blank lines are dropped: they are neither records nor faults. Of a repeated
    key the last value counts; the session setting for that is switched on here.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col("value")
    nonblank = lines.where(strip_unicode(value) != "")
    # The parser ignores what follows a closed array, so the line's own hash must come back behind it.
    mark = F.xxhash64(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    size = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    kind = F.schema_of_variant(first)
    whole = F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(mark)
    reason = (
        F.when(wrapped.isNull(), F.lit("malformed JSON: truncated text or trailing junk"))
        .when(size > 2, F.lit("more than one JSON value on the line"))
        .when(~whole, F.lit("trailing junk after the JSON value"))
        .when(kind.startswith("ARRAY"), F.lit("JSON array, not an object"))
        .when(~kind.startswith("OBJECT"), F.lit("bare JSON value, not an object"))
    )
    return nonblank.withColumn("_obj", first).withColumn("_reason", reason)


def field(obj: Column, name: str, dtype: T.DataType) -> Column:
    """One typed field of a parsed object; absent, JSON null or mistyped gives NULL."""
    v = F.try_variant_get(obj, f"$.{name}", "variant")
    kind = F.schema_of_variant(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind.rlike(_NUMERIC), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.IntegerType):
        text = F.try_variant_get(v, "$", "string")
        return (
            F.when(kind.rlike(_INTEGRAL), F.try_variant_get(v, "$", "int"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("int"))
        )
    if isinstance(dtype, T.DateType):
        text = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        return F.try_to_date(text, "yyyy-MM-dd")
    raise TypeError(f"unsupported field type {dtype}")


def raw_number_text(obj: Column, name: str) -> Column:
    """A field as text when it is a JSON number or string, else NULL."""
    v = F.try_variant_get(obj, f"$.{name}", "variant")
    kind = F.schema_of_variant(v)
    return F.when(kind.rlike(_NUMERIC) | (kind == "STRING"), F.try_variant_get(v, "$", "string"))


def records(parsed: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed record columns of the well-formed lines."""
    ok = parsed.where(F.col("_reason").isNull())
    return ok.select(*keep, *[field(F.col("_obj"), f.name, f.dataType).alias(f.name) for f in schema.fields])


def quarantined(parsed: DataFrame) -> DataFrame:
    """The malformed lines with file, line number, raw text and reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "source_file", "line_no", "value", F.col("_reason").alias("reason")
    )
