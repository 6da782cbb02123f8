"""Batch report jobs: from a feed directory to per-period report files.

The three reports of the live job, computed over the whole feed at once:

* profit -- every watched symbol's averages and profit per sliding 10-minute
  window (every 5 minutes), best profit first
* rsi    -- every watched symbol's latest RSI at each minute end
* volume -- every watched symbol's volume per 10-minute window, largest first

Rejected feed lines go to ``<out>/rejects`` with their reason (or stop the
job with ``on_error="fail"``).  Quotes are the last element per symbol of
each accepted line, timed by their own timestamp and ordered by
(ts, file_time, file_name, line_no).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import rsi as R
from tickerlens.operators import windows as W
from tickerlens.operators.quotes import Symbols, listed, watch_symbols
from tickerlens.reports import lines as L
from tickerlens.reports.files import write_period_files
from tickerlens.session import checkpoint_dir
from tickerlens.sources import feed as FD

FEED_ORDER = ["ts", "file_time", "file_name", "line_no"]
PERIODS = {"profit": ("window_end", "rank"), "rsi": ("minute_end", "seq"), "volume": ("window_end", "rank")}


class RejectedLinesError(ValueError):
    """Raised when a feed holds lines that cannot be read and on_error is 'fail'."""


def feed_quotes(validated: DataFrame, symbols: Symbols | None = None) -> DataFrame:
    """Last quote per symbol of each accepted line, with its line's identity and arrival time."""
    q = FD.parsed_quotes(validated, last_only=True,
                         line_cols=("line_id", "file_name", "line_no", "file_time"))
    if symbols is not None:
        q = listed(q, symbols)
    return q


def report_lines(quotes: DataFrame, symbols: Symbols, order: list[str], report: str) -> DataFrame:
    """The lines of one report ("profit", "rsi" or "volume") from quotes of the watched symbols."""
    if report == "profit":
        return L.profit_lines(W.idle_profit_windows(quotes, symbols))
    if report == "volume":
        return L.volume_lines(W.idle_volume_windows(quotes, symbols))
    series = quotes.select("symbol", *order, "close")
    return L.rsi_lines(R.minute_readout(R.rsi(series, ["symbol"], order), order, symbols))


def first_lines(spark: SparkSession, feed_dir: str, watchlists: DataFrame, reports: tuple[str, ...] = tuple(PERIODS),
                list_name: str = "core", k: int = 10) -> DataFrame:
    """Preview: the first k lines of every period of the reports, printed and returned.  Writes no report files."""
    symbols = watch_symbols(watchlists, list_name)
    checkpoint_dir(spark)
    # The watched quotes are a small share of the feed; each report reads them again, the feed itself only once.
    quotes = feed_quotes(FD.validate_lines(FD.scan_feed(spark, feed_dir)), symbols).checkpoint()
    parts = []
    for name in reports:
        period, seq = PERIODS[name]
        lines = report_lines(quotes, symbols, FEED_ORDER, name).where(F.col(seq) <= k)
        parts.append(lines.select(F.lit(name).alias("report"), F.col(period).alias("period_end"), F.col(seq).alias("seq"), "line"))
    first = reduce(DataFrame.unionByName, parts).checkpoint()
    for row in first.orderBy("report", "period_end", "seq").toLocalIterator():
        print(row["report"], row["period_end"], row["line"])
    return first


def quarantine(validated: DataFrame, out_dir: str, on_error: str) -> None:
    rej = FD.rejects(validated)
    if on_error == "fail":
        if rej.limit(1).count():
            raise RejectedLinesError("the feed holds lines that cannot be read; see feed_rejects")
    elif on_error == "quarantine":
        rej.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    else:
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def run_report_jobs(spark: SparkSession, feed_dir: str, watchlists: DataFrame, out_dir: str,
                    reports: tuple[str, ...] = ("profit", "rsi", "volume"), list_name: str = "core",
                    on_error: str = "quarantine") -> dict[str, DataFrame]:
    """Write the requested reports under ``<out_dir>/<report>/`` and return their lines."""
    symbols = watch_symbols(watchlists, list_name)
    validated = FD.validate_lines(FD.scan_feed(spark, feed_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(validated, out_dir, on_error)
        checkpoint_dir(spark)
        # The watched quotes are a small share of the feed, which the reports need not go through again.
        quotes = feed_quotes(validated, symbols).checkpoint()
        out = {}
        for name in reports:
            period, seq = PERIODS[name]
            df = report_lines(quotes, symbols, FEED_ORDER, name)
            write_period_files(df, os.path.join(out_dir, name), period, seq)
            out[name] = df
        return out
    finally:
        validated.unpersist()
