"""The live report job on the feed's own clock: every quote counts when its file arrives.

One query parses the feed and lands each line once, as typed quotes or with
the reason why it was rejected.  Three report queries read the landed lines as
a stream, side by side, each with its own checkpoint.  Windows and RSI series
are states that Spark keeps; nothing is late and nothing has to be closed.

A file's first line brings every watched symbol into the file's periods, with
or without quotes.  Each trigger therefore yields whole periods, and their
report files replace those of earlier triggers until no more files arrive in
the period.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickerlens._shipping import ship_by_value
from tickerlens.functions.time import MICROS
from tickerlens.operators import rsi as R
from tickerlens.operators import windows as W
from tickerlens.operators.ordered import rescaled, segmented_affine_scan, smoothing_steps
from tickerlens.operators.quotes import Symbols, listed, symbol_table
from tickerlens.reports import lines as L
from tickerlens.reports.files import write_period_files
from tickerlens.sources import feed as FD
from tickerlens.streaming.live import catch_up, print_first

ship_by_value(__name__)

LANDED = ("line_id long, file_name string, line_no int, file_time timestamp, reason string, value string, "
          "quotes array<struct<symbol: string, open: double, close: double, volume: double>>")
REPORTS = ("profit", "rsi", "volume")
MINUTE = 60 * MICROS
#: How long a window's sums are kept for files that arrive out of order.
KEPT = "1 hour"


def landed_lines(validated: DataFrame) -> DataFrame:
    """Each feed line with its last quote per symbol, or with its reason and text if it was rejected."""
    quotes = F.transform(FD.last_per_symbol(F.col("quotes")), lambda q: F.struct(*[q[c].alias(c) for c in ("symbol", "open", "close", "volume")]))
    rejected = F.when(F.col("reason").isNotNull(), F.col("value"))
    return validated.select("line_id", "file_name", "line_no", "file_time", "reason", rejected.alias("value"), quotes.alias("quotes"))


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines with their reasons."""
    landed = spark.read.schema(LANDED).parquet(os.path.join(out_dir, "lines"))
    return landed.where(F.col("reason").isNotNull()).drop("quotes")


def watched_rows(landed: DataFrame, symbols: Symbols) -> DataFrame:
    """The watched symbols' quotes, and for every file one row without prices per watched symbol."""
    names = symbol_table(landed.sparkSession, symbols)
    watch = names.agg(F.collect_list("symbol").alias("watched"))  # one row
    none = F.lit(None).cast("double")
    marks = F.transform("watched", lambda s: F.struct(s.alias("symbol"), none.alias("open"), none.alias("close"), none.alias("volume")))
    marks = F.when(F.col("line_no") == 1, marks).otherwise(F.slice(marks, 1, 0))
    both = F.concat(F.coalesce("quotes", F.slice(marks, 1, 0)), marks)
    rows = landed.crossJoin(watch).select("file_time", "file_name", "line_no", F.inline(both))
    return listed(rows, symbols if isinstance(symbols, list) else names)


def window_sums(rows: DataFrame, report: str) -> DataFrame:
    """What the profit or volume report needs of every window that a trigger touches."""
    length, slide, sums = ("600 seconds", "300 seconds", [F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close")])
    if report == "volume":
        slide, sums = length, [F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume")]
    grouped = rows.withWatermark("file_time", KEPT).groupBy(F.window("file_time", length, slide).alias("w"), "symbol")
    found = grouped.agg(*sums, F.count("close").alias("n"))
    return found.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", *found.columns[2:])


def minute_states(rows: DataFrame, period: int = R.DEFAULT_PERIOD) -> DataFrame:
    """Each symbol's RSI state at the end of every minute in which a file arrived.

    A symbol's quotes count in the order of arrival.  A task holds one symbol's rows of one trigger.
    """
    def advance(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(parts)).sort_values(["at", "file_name", "line_no"], kind="stable")
        last, gain, loss, n = state.get if state.exists else (0.0, 0.0, 0.0, 0)
        quotes = new[new["close"].notna()]
        close = np.concatenate([[last], quotes["close"].to_numpy(dtype=float)])
        count = n + np.arange(len(close))
        gains, losses = np.array([gain]), np.array([loss])
        if len(quotes):
            change = np.diff(close)
            scale, up = smoothing_steps(count[1:], np.maximum(change, 0.0), period)
            _, down = smoothing_steps(count[1:], np.maximum(-change, 0.0), period)
            scale, up, down = segmented_affine_scan(scale, up, down, np.arange(len(change)) == 0)
            up, down = rescaled(scale * gain + up, scale * loss + down)
            gains, losses = np.append(gains, up), np.append(losses, down)
        state.update((float(close[-1]), float(gains[-1]), float(losses[-1]), int(count[-1])))
        ends = np.unique(new["at"].to_numpy() // MINUTE + 1) * MINUTE
        at = np.searchsorted(quotes["at"].to_numpy(), ends)
        made = pd.DataFrame({"symbol": key[0], "end_us": ends, "close": close[at], "avg_gain": gains[at], "avg_loss": losses[at], "n": count[at]})
        yield made[made["n"] > 0]

    rows = rows.select("symbol", F.unix_micros("file_time").alias("at"), "file_name", "line_no", "close")
    found = rows.groupBy("symbol").applyInPandasWithState(
        advance, "symbol string, end_us long, close double, avg_gain double, avg_loss double, n long",
        "close double, avg_gain double, avg_loss double, n long", "update", "NoTimeout")
    return R.with_rsi(found.withColumn("minute_end", F.timestamp_micros("end_us")), period)


def report_writer(report: str, folder: str, console: bool) -> Callable[[DataFrame, int], None]:
    """Write the periods of a trigger; a repeated trigger writes the same files again."""
    def write(found: DataFrame, batch_id: int) -> None:
        if report == "profit":
            lines = L.profit_lines(found.withColumn("profit", F.col("avg_close") - F.col("avg_open")))
        else:
            lines = L.volume_lines(found) if report == "volume" else L.rsi_lines(found)
        period, seq = ("minute_end", "seq") if report == "rsi" else ("window_end", "rank")
        lines = lines.persist()
        write_period_files(lines, folder, period, seq)
        if console:
            print_first(lines, period, seq)
        lines.unpersist()
    return write


def start_arrival_reports(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_root: str, symbols: Symbols,
                          interval: str = "60 seconds", console: bool = False) -> dict[str, StreamingQuery]:
    """Start the landing query ("lines") and the reports "profit", "rsi" and "volume".

    What has arrived already is landed first, so the reports begin with all of it.
    Report files go to ``<out_dir>/<report>``, landed lines to ``<out_dir>/lines``.
    Started again with the same folders, each query goes on from its checkpoint.
    See ``finish_arrival_reports`` to stop them.
    """
    def start(df: DataFrame, name: str, **trigger) -> StreamingQuery:
        writer = df.writeStream if name == "lines" else df.writeStream.outputMode("update").foreachBatch(
            report_writer(name, os.path.join(out_dir, name), console))
        if name == "lines":
            writer = writer.format("parquet").option("path", os.path.join(out_dir, name))
        return (writer.queryName(f"arrival_{name}").option("checkpointLocation", os.path.join(checkpoint_root, name))
                .trigger(**(trigger or {"processingTime": interval})).start())

    lines = landed_lines(FD.validate_lines(FD.scan_feed(spark, feed_dir, stream=True)))
    start(lines, "lines", availableNow=True).awaitTermination()
    started = {"lines": start(lines, "lines")}
    for name in REPORTS:
        rows = watched_rows(spark.readStream.schema(LANDED).parquet(os.path.join(out_dir, "lines")), symbols)
        started[name] = start(minute_states(rows) if name == "rsi" else window_sums(rows, name), name)
    return started


def finish_arrival_reports(started: dict[str, StreamingQuery]) -> None:
    """Stop the job once all files that have arrived are reported."""
    catch_up([started["lines"]])
    catch_up(started[name] for name in REPORTS)
