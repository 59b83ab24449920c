"""Keep one row per key, choosing the survivor by an explicit ordering.

``row_number() == 1`` over a window lets Spark insert a partial
WindowGroupLimit before the shuffle, so a hot key (one ISBN, or all NULL
ISBNs) leaves each map task as a single row: the shuffle carries at most
one row per key per task, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(*cols: str) -> list[Column]:
    """Ascending, NULLs last (code-point order for strings)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc(*cols: str) -> list[Column]:
    """Descending, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
