"""Report text lines, in the layout of the console and text reports.

* profit: ``(AvgOpen:<d> AvgClose:<d> MaxProfit:<d> Count:<n>,<symbol>)``
* RSI, ready: ``(<symbol>,<rsi>)``
* RSI, warm-up: ``(<symbol>,close:<d>avgGain:<d>avgLoss:<d>count:<n>rsi:0)``
* volume: ``(<d>,<symbol>)``

Doubles are written as Java writes them (see ``functions.formatting``); a
missing average (an empty window) is written as NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.formatting import report_double, report_int
from tickerlens.operators import windows as W


def profit_lines(idle_profits: DataFrame) -> DataFrame:
    """window_end, rank, line for every (window, symbol) row, best profit first."""
    ranked = W.profit_ranking(idle_profits)
    line = F.concat(F.lit("(AvgOpen:"), report_double("avg_open"), F.lit(" AvgClose:"), report_double("avg_close"),
                    F.lit(" MaxProfit:"), report_double("profit"), F.lit(" Count:"), report_int("n"),
                    F.lit(","), F.col("symbol"), F.lit(")"))
    return ranked.select("window_end", "rank", line.alias("line"))


def volume_lines(idle_volumes: DataFrame) -> DataFrame:
    ranked = W.volume_ranking(idle_volumes)
    line = F.concat(F.lit("("), report_double("volume"), F.lit(","), F.col("symbol"), F.lit(")"))
    return ranked.select("window_end", "rank", line.alias("line"))


def rsi_lines(readout: DataFrame) -> DataFrame:
    """minute_end, symbol, seq (symbol byte order within the minute), line."""
    seq = F.row_number().over(Window.partitionBy("minute_end").orderBy("symbol"))
    ready_line = F.concat(F.lit("("), F.col("symbol"), F.lit(","), report_double("rsi"), F.lit(")"))
    warm_line = F.concat(F.lit("("), F.col("symbol"), F.lit(",close:"), report_double("close"),
                         F.lit("avgGain:"), report_double("avg_gain"), F.lit("avgLoss:"), report_double("avg_loss"),
                         F.lit("count:"), report_int("n"), F.lit("rsi:0)"))
    return readout.select("minute_end", "symbol", seq.alias("seq"),
                          F.when(F.col("ready"), ready_line).otherwise(warm_line).alias("line"))
