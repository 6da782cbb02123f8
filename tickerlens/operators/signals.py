"""Trading signals from the RSI, and how prices moved after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.time import add_seconds
from tickerlens.operators.asof import with_earlier

ZONE_DECIMALS = 6


def rsi_signals(rows: DataFrame, oversold: float = 30.0, overbought: float = 70.0) -> DataFrame:
    """The rows at which a symbol's RSI enters a zone, with ``zone``.

    A ready row below ``oversold`` or above ``overbought`` is in that zone;
    staying in a zone gives no further signal.
    """
    level = F.round("rsi", ZONE_DECIMALS)
    zone = F.when(F.col("ready") & (level < oversold), "oversold").when(F.col("ready") & (level > overbought), "overbought")
    zoned = rows.withColumn("zone", F.coalesce(zone, F.lit("none")))
    seen = with_earlier(zoned, ["symbol"], ["ts", "snapshot_id"], "zone", "_zone_before")
    entered = (F.col("zone") != "none") & ~F.col("zone").eqNullSafe(F.col("_zone_before"))
    return seen.where(entered).drop("_zone_before")


def signal_outcomes(signals: DataFrame, quotes: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Add the symbol's last quote within the horizon after each signal, and the relative price move up to it.

    Each signal is placed among the quotes at the end of its horizon and takes
    the quote before it, so no signal is paired with every quote of its hour.
    """
    quote = F.struct("ts", "close")
    ends = signals.select("symbol", add_seconds("ts", horizon_seconds).alias("ts"), "snapshot_id", F.lit(True).alias("is_end"),
                          F.lit(None).cast("struct<ts:timestamp,close:double>").alias("quote"),
                          F.struct("ts", "zone", "rsi", "close").alias("signal"))
    marks = quotes.select("symbol", "ts", "snapshot_id", F.lit(False).alias("is_end"), quote.alias("quote"))
    placed = with_earlier(marks.unionByName(ends, allowMissingColumns=True), ["symbol"], ["ts", "is_end", "snapshot_id"],
                          "quote", "exit").where("is_end")
    leaves = F.col("exit.ts") > F.col("signal.ts")
    return placed.select(
        "symbol", "snapshot_id", "signal.*", F.when(leaves, F.col("exit.ts")).alias("exit_ts"),
        F.when(leaves, F.col("exit.close")).alias("exit_close"),
        F.when(leaves & (F.col("signal.close") != 0), F.try_divide("exit.close", "signal.close") - 1).alias("outcome"))
