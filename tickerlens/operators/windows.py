"""Window aggregates, rankings and top-k over quotes.

Windows are aligned to the Unix epoch and half open, ``start <= ts < end``.
Aggregation runs keyed by (window, symbol) with a partial step before the
shuffle, so a symbol that dominates the feed does not pile up in one task.
Rankings partition by window only; a window holds at most one row per
symbol, so those partitions stay bounded by the symbol universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.time import add_seconds, parse_seconds
from tickerlens.operators.quotes import Symbols, symbol_table

PROFIT_DECIMALS = 6
#: Steps of a time grid that one row stands for while the grid is spread over the tasks.
STRETCH = 256


def _window(time_col: str, length: str | int, slide: str | int | None) -> Column:
    length_s = parse_seconds(length)
    if slide is None or parse_seconds(slide) == length_s:
        return F.window(time_col, f"{length_s} seconds")
    return F.window(time_col, f"{length_s} seconds", f"{parse_seconds(slide)} seconds")


def moving_averages(quotes: DataFrame, length: str | int = "10 minutes", slide: str | int = "5 minutes",
                    time_col: str = "ts", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Mean open, mean close and quote count per key and sliding window."""
    w = _window(time_col, length, slide)
    agg = quotes.groupBy(w.alias("w"), *keys).agg(
        F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "avg_open", "avg_close", "n")


def window_profit(quotes: DataFrame, length: str | int = "10 minutes", slide: str | int = "5 minutes",
                  time_col: str = "ts", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Moving averages plus profit = mean close - mean open (may be negative)."""
    ma = moving_averages(quotes, length, slide, time_col, keys)
    return ma.select("window_start", "window_end", *keys, "avg_open", "avg_close",
                     (F.col("avg_close") - F.col("avg_open")).alias("profit"), "n")


def window_volume(quotes: DataFrame, length: str | int = "10 minutes", time_col: str = "ts",
                  keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Total volume and quote count per key in consecutive windows."""
    w = _window(time_col, length, None)
    agg = quotes.groupBy(w.alias("w"), *keys).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "volume", "n")


def profit_order() -> list[Column]:
    """Best profit first; profits equal to 6 decimals tie and fall back to symbol."""
    return [F.round("profit", PROFIT_DECIMALS).desc_nulls_last(), F.col("symbol").asc()]


def volume_order() -> list[Column]:
    return [F.col("volume").desc_nulls_last(), F.col("symbol").asc()]


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1, 2, 3 ... numbering per partition (no gaps, no repeats)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def profit_ranking(profits: DataFrame, partition: tuple[str, ...] = ("window_start",)) -> DataFrame:
    return rank_within(profits, list(partition), profit_order())


def volume_ranking(volumes: DataFrame, partition: tuple[str, ...] = ("window_start",)) -> DataFrame:
    return rank_within(volumes, list(partition), volume_order())


def top_k(ranked: DataFrame, k: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows ranked k or better; over a row_number this plans a per-window group limit."""
    return ranked.where(F.col(rank_col) <= k)


def scorecard(rsi_rows: DataFrame, length: str | int = "10 minutes") -> DataFrame:
    """Profit, volume and latest RSI of every symbol in consecutive windows, with its ranks.

    ``rsi_rows`` are usable quotes with ``rsi`` and ``ready``; one aggregation serves all three analyses.
    """
    at = F.struct("ts", "snapshot_id")
    per = rsi_rows.groupBy(_window("ts", length, None).alias("w"), "symbol").agg(
        F.count(F.lit(1)).alias("n"), (F.avg("close") - F.avg("open")).alias("profit"), F.sum("volume").alias("volume"),
        F.max_by("rsi", at).alias("rsi"), F.max_by("ready", at).alias("ready"))
    rows = per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "n", "profit",
                      "volume", "rsi", "ready")
    ranked = rank_within(rows, ["window_start"], profit_order(), "profit_rank")
    return rank_within(ranked, ["window_start"], volume_order(), "volume_rank")


def leader_counts(ranked: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """How many windows each symbol led (rank 1), with optional extra aggregates."""
    aggs = [F.count(F.lit(1)).alias("windows_led")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return ranked.where(F.col("rank") == 1).groupBy("symbol").agg(*aggs)


def symbol_times(bounds: DataFrame, symbols: Symbols, step: int, name: str) -> DataFrame:
    """Every time from ``lo`` to ``hi`` in steps of some seconds, for every symbol.

    ``bounds`` is one row.  Its span is cut into stretches of ``STRETCH`` steps.
    Stretches and symbols are paired and spread over the tasks before the times
    are filled in, so it does not matter which side of the pairing is broadcast.
    """
    spark = bounds.sparkSession
    after = lambda steps: F.make_dt_interval(secs=F.lit(step * steps))
    cut = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", after(STRETCH))).alias("since"), "hi")
    pairs = cut.crossJoin(symbol_table(spark, symbols))
    spread = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "since", "symbol")
    until = F.least(F.col("since") + after(STRETCH - 1), "hi")
    return spread.select(F.explode(F.sequence("since", until, after(1))).alias(name), "symbol")


def window_grid(windows: DataFrame, symbols: Symbols, slide: str | int) -> DataFrame:
    """Every window from the earliest to the latest start in ``windows``, for every symbol.

    ``windows`` needs ``window_start``/``window_end`` columns of equally long windows.
    """
    bounds = windows.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    return symbol_times(bounds, symbols, parse_seconds(slide), "window_start")


def idle_profit_windows(watched: DataFrame, symbols: Symbols, length: str | int = "10 minutes",
                        slide: str | int = "5 minutes") -> DataFrame:
    """Window profit for every listed symbol in every window, n = 0 where empty."""
    prof = window_profit(watched, length, slide)
    grid = window_grid(prof, symbols, slide)
    j = grid.join(prof.drop("window_end"), ["window_start", "symbol"], "left")
    return j.select("window_start", add_seconds("window_start", parse_seconds(length)).alias("window_end"), "symbol", "avg_open", "avg_close", "profit",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def idle_volume_windows(watched: DataFrame, symbols: Symbols, length: str | int = "10 minutes") -> DataFrame:
    """Window volume for every listed symbol in every window, 0 where nothing traded."""
    vol = window_volume(watched, length)
    grid = window_grid(vol, symbols, length)
    j = grid.join(vol.drop("window_end"), ["window_start", "symbol"], "left")
    return j.select("window_start", add_seconds("window_start", parse_seconds(length)).alias("window_end"), "symbol",
                    F.coalesce("volume", F.lit(0.0)).alias("volume"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
