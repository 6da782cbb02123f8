"""Relative strength index over all history, per symbol.

Rules (period P, default 10), with n the 1-based place of a quote in its
symbol's series:

* change = close - previous close; gain = max(change, 0), loss = max(-change, 0)
* G = L = 0 at n = 1; running sums below P; at n = P the sum is divided by P
  (so the seed holds P - 1 changes); after that G = ((P - 1) * G + gain) / P
* rs = 0 if G = 0, else 100 if L = 0, else G / L
* rsi = 100 - 100 / (1 + rs) once n >= P (``ready``), else 0

A series with only gains therefore reads 99.009901 and a flat one 0.  The
series is never windowed: every quote since the first counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.time import next_boundary
from tickerlens.operators.ordered import ordered_series
from tickerlens.operators.quotes import Symbols, listed

DEFAULT_PERIOD = 10


def gains_losses(series: DataFrame, keys: list[str], order: list[str], value: str = "close") -> DataFrame:
    """n, change, gain and loss per row of each key's ordered series."""
    return ordered_series(series, keys, order, value)


def smoothed(series: DataFrame, keys: list[str], order: list[str], value: str = "close",
             period: int | tuple[int, ...] = DEFAULT_PERIOD, state: DataFrame | None = None) -> DataFrame:
    """gains_losses plus the running smoothed gain and loss (avg_gain, avg_loss).

    With ``state``, the last earlier row of each key, series go on from there.
    With several periods each row comes once for each, named in a column ``period``.
    """
    return ordered_series(series, keys, order, value, period=period, state=state)


def rs_expr(g: Column, lo: Column) -> Column:
    return F.when(g == 0, F.lit(0.0)).when(lo == 0, F.lit(100.0)).otherwise(g / lo)


def with_rsi(df: DataFrame, period: int | tuple[int, ...] = DEFAULT_PERIOD) -> DataFrame:
    """Add ``ready`` and ``rsi`` to rows carrying n, avg_gain and avg_loss."""
    ready = F.col("n") >= (F.col("period") if isinstance(period, tuple) else period)
    rsi = F.when(ready, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs_expr(F.col("avg_gain"), F.col("avg_loss"))))
    return df.withColumn("ready", ready).withColumn("rsi", F.coalesce(rsi, F.lit(0.0)))


def rsi(series: DataFrame, keys: list[str], order: list[str], value: str = "close",
        period: int | tuple[int, ...] = DEFAULT_PERIOD, state: DataFrame | None = None) -> DataFrame:
    return with_rsi(smoothed(series, keys, order, value, period, state), period)


def latest(rsi_rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest order key per key (partial aggregation, no sort)."""
    cols = [c for c in rsi_rows.columns if c not in keys]
    best = rsi_rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def minute_readout(rsi_rows: DataFrame, order: list[str], symbols: Symbols,
                   step_seconds: int = 60) -> DataFrame:
    """Each symbol's latest RSI state at every minute end, repeated through quiet minutes.

    For a symbol, minute ends run from the first one after its earliest
    quote to the first one after the latest quote of any listed symbol.  A
    minute end shows the last row with ts strictly before it.  Rows are
    reduced to one per (symbol, minute) first; each of these looks ahead to the
    symbol's next one and repeats itself up to there.
    """
    value_cols = ["close", "avg_gain", "avg_loss", "n", "ready", "rsi"]
    r = listed(rsi_rows, symbols)
    per_minute = r.groupBy("symbol", next_boundary("ts", step_seconds).alias("minute_end")).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("v"))
    step = F.make_dt_interval(secs=F.lit(step_seconds))
    following = F.lead("minute_end").over(Window.partitionBy("symbol").orderBy("minute_end"))
    last = per_minute.agg(F.max("minute_end")).scalar()
    until = per_minute.select("symbol", "minute_end", "v", following.alias("next")).withColumn("until", F.coalesce(F.col("next") - step, last))
    return until.select("symbol", F.explode(F.sequence("minute_end", "until", step)).alias("minute_end"),
                        *[F.col(f"v.{c}").alias(c) for c in value_cols])
