"""Project a frame onto a declared schema in one select."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, values: Mapping[str, Any] | None = None) -> DataFrame:
    """Columns of ``schema``, in order and typed.

    A name in ``values`` takes that Column or literal (overriding any column of
    that name); otherwise a column of the same name is cast; an absent column
    becomes NULL. Extra columns are dropped. Conforming twice changes nothing.
    """
    values = dict(values or {})
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in values:
            v = values[field.name]
            expr = v if isinstance(v, Column) else F.lit(v)
        elif field.name in present:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*out)
