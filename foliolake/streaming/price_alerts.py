"""Alerts for products offered below their lowest price so far, from landed bronze web files.

Each product's lowest price is kept as stream state, so a batch only touches
the products it brings. The file sink and the state share one checkpoint: a
restart neither loses nor repeats alerts. Lines that are not sound records are
passed over here; the curated web stream sets them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foliolake.operators.json_lines import parse_lines, records
from foliolake.schemas import WEB_BRONZE_LINES, WEB_RECORD

ALERTS = "upc string, landed_at timestamp, price_gbp double, previous_low double"
_LOWS = "upc string, landed long, price_gbp double, previous_low double"


def new_lows(key: tuple[str], offers: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one product: its offers of this batch in landing order against the lowest price so far."""
    prices: dict[int, float] = {}
    for part in offers:
        for landed, price in part.groupby("landed")["price_gbp"].min().items():
            prices[landed] = min(price, prices.get(landed, price))
    low = state.get[0] if state.exists else None
    rows = []
    for landed, price in sorted(prices.items()):
        if low is not None and price < low:
            rows.append((key[0], landed, price, low))
        low = price if low is None else min(low, price)
    state.update((low,))
    if rows:
        yield pd.DataFrame(rows, columns=["upc", "landed", "price_gbp", "previous_low"])


def run_price_alerts(spark: SparkSession, landing_dir: str, state_root: str, files_per_batch: int | None = None) -> None:
    """Process every file landed so far, then stop; a later call resumes where this one ended.

    Files must arrive in the order of their rows' ``landed_at``, and rows with
    the same ``landed_at`` in one file.
    """
    reader = spark.readStream.schema(WEB_BRONZE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    offers = records(parse_lines(reader.parquet(landing_dir)), WEB_RECORD, keep=("landed_at",)).where(
        (F.col("upc") != "") & (F.col("price_gbp") > 0) & (F.col("price_gbp") < float("inf"))
    )
    lows = offers.select("upc", F.unix_micros("landed_at").alias("landed"), "price_gbp").groupBy("upc").applyInPandasWithState(
        new_lows, _LOWS, "low double", "append", GroupStateTimeout.NoTimeout
    )
    alerts = lows.select("upc", F.timestamp_micros("landed").alias("landed_at"), "price_gbp", "previous_low")
    query = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{state_root}/alerts").option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def price_alerts(spark: SparkSession, state_root: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS).parquet(f"{state_root}/alerts")
