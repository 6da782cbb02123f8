"""Stand-in price bars built from a generic events table.

Event streams carry no prices, so they are turned into bars: one bar per
stand-in symbol and hour, the hour relabelled as a minute after the origin so
the default 10-minute windows and period-10 RSI apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickerlens.functions.time import floor_time, wall_clock_as_utc

# Stand-in ticker for each event type; any other type becomes OTHER.
EVENT_TYPE_SYMBOLS = {"click": "MSFT", "view": "GOOGL", "purchase": "ADBE", "signup": "FB"}
OTHER_SYMBOL = "OTHER"
# 2024-01-01 00:00:00 UTC, the origin the hours are counted from.
ORIGIN_MICROS = 1_704_067_200 * 1_000_000
HOUR_MICROS = 3_600 * 1_000_000
MINUTE_MICROS = 60 * 1_000_000


def event_symbol(col: str = "event_type"):
    expr = F.lit(OTHER_SYMBOL)
    for etype, sym in reversed(list(EVENT_TYPE_SYMBOLS.items())):
        expr = F.when(F.col(col) == etype, F.lit(sym)).otherwise(expr)
    return expr


def event_bars(events: DataFrame) -> DataFrame:
    """One OHLCV bar per (stand-in symbol, hour), the hour written as minute h."""
    e = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull() & F.col("value").isNotNull())
    e = e.dropDuplicates()
    if isinstance(e.schema["ts"].dataType, TimestampNTZType):
        e = e.withColumn("ts", wall_clock_as_utc("ts"))
    us = F.unix_micros(F.col("ts"))
    k = F.coalesce(F.expr("try_cast(get_json_object(props, '$.k') AS BIGINT)"), F.lit(0))
    keyed = e.select(event_symbol().alias("symbol"),
                     F.floor((us - F.lit(ORIGIN_MICROS)) / F.lit(HOUR_MICROS)).alias("h"),
                     F.struct("event_id", "ts", "value").alias("ev"),
                     "value", k.alias("k"))
    bars = keyed.groupBy("symbol", "h").agg(
        F.min("ev").alias("first"), F.max("ev").alias("last"),
        F.max("value").alias("high"), F.min("value").alias("low"), F.sum("k").alias("k_sum"))
    return bars.select(
        "symbol",
        F.timestamp_micros(F.lit(ORIGIN_MICROS) + F.col("h") * F.lit(MINUTE_MICROS)).alias("ts"),
        F.col("h").cast("string").alias("snapshot_id"),
        F.col("first.value").alias("open"), "high", "low", F.col("last.value").alias("close"),
        F.col("k_sum").cast("double").alias("volume"),
        F.lit(True).alias("present"))


def watched_event_bars(events: DataFrame) -> DataFrame:
    return event_bars(events).where(F.col("symbol").isin(list(EVENT_TYPE_SYMBOLS.values())))


def hourly_closes(events: DataFrame) -> DataFrame:
    """Per event type and UTC hour with events, the value of the event with the greatest (event_id, ts, value)."""
    e = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull() & F.col("value").isNotNull())
    if isinstance(e.schema["ts"].dataType, TimestampNTZType):
        e = e.withColumn("ts", wall_clock_as_utc("ts"))
    last = e.groupBy("event_type", floor_time("ts", 3600).alias("hour")).agg(F.max(F.struct("event_id", "ts", "value")).alias("last"))
    return last.select("event_type", "hour", F.col("last.value").alias("close"))
