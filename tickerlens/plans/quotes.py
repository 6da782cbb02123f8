"""Named analyses over the landed quote tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
``data_dir`` holds ``quotes.parquet`` and ``watchlists.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import glitches as G
from tickerlens.operators import quotes as Q
from tickerlens.operators import windows as W
from tickerlens.operators.correlation import hourly_changes, most_alike
from tickerlens.session import checkpoint_dir, scratch_dir
from tickerlens.sources.tables import read_quotes, read_watchlists

CORE = "core"


def _u(spark: SparkSession, data_dir: str, symbols: DataFrame | None = None) -> DataFrame:
    return Q.usable_quotes(read_quotes(spark, data_dir), symbols)


def _core(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    return Q.watch_symbols(read_watchlists(spark, data_dir), list_name)


# -- landed quotes ----------------------------------------------------------

def quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (snapshot_id, position) once, all columns unchanged."""
    return Q.dedup_quotes(read_quotes(spark, data_dir))


def typed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quotes with a time and five plain doubles."""
    return Q.typed_bars(read_quotes(spark, data_dir))


def last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable quotes: one per (snapshot_id, symbol), last element wins."""
    return _u(spark, data_dir)


def watchlist_quotes(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    """Usable quotes of one watchlist's symbols, matched exactly as written."""
    return _u(spark, data_dir, _core(spark, data_dir, list_name))


def filled_snapshots(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    """Every snapshot times every watched symbol, zero placeholders where absent."""
    return Q.filled_snapshots(read_quotes(spark, data_dir), _core(spark, data_dir, list_name))


def bar_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bar_profit(_u(spark, data_dir))


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.volume_series(_u(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and volume per symbol and day, for charts; missing numbers stay missing."""
    return Q.daily_bars(Q.usable_quotes(read_quotes(spark, data_dir), missing=None))


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol, the ten others whose hourly price changes are most like its own.  Runs jobs when called."""
    return most_alike(hourly_changes(_u(spark, data_dir)))


def price_glitches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing or outlying prices; their quotes are set aside and the others written as a clean quote table.

    Writes ``<out_dir>/clean``, with the columns of ``last_quote``, and
    ``<out_dir>/set_aside``: a row per faulty price, with its quote.  Without
    ``out_dir``, a fresh folder below the checkpoint folder is used.
    """
    out = out_dir or scratch_dir(spark, "glitches")
    checkpoint_dir(spark)
    u = _u(spark, data_dir).checkpoint()
    key = ["snapshot_id", "symbol"]
    found = G.price_glitches(u).select(*key, "field", "price", "typical", "reason")
    u.join(found, key).write.mode("overwrite").parquet(os.path.join(out, "set_aside"))
    aside = spark.read.parquet(os.path.join(out, "set_aside"))
    u.join(aside, key, "left_anti").select(*u.columns).write.mode("overwrite").parquet(os.path.join(out, "clean"))
    return aside.select(*key, "field", "ts", "price", "typical", "reason")


# -- windows ----------------------------------------------------------------

def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean open/close and count per symbol, 10-minute windows sliding by 5."""
    return W.moving_averages(_u(spark, data_dir))


def window_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_profit(_u(spark, data_dir))


def profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.profit_ranking(W.window_profit(_u(spark, data_dir)))


def top_profit_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return W.top_k(profit_ranking(spark, data_dir), k)


def window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_volume(_u(spark, data_dir))


def volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.volume_ranking(W.window_volume(_u(spark, data_dir)))


def top_volume_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return W.top_k(volume_ranking(spark, data_dir), k)


def moving_averages_custom(spark: SparkSession, data_dir: str, length: str = "60 minutes",
                           slide: str = "15 minutes") -> DataFrame:
    """Window profit with a chosen window length and slide (default 1 h by 15 min)."""
    return W.window_profit(_u(spark, data_dir), length, slide)


def volume_ranking_hourly(spark: SparkSession, data_dir: str, length: str = "60 minutes",
                          k: int = 10) -> DataFrame:
    return W.top_k(W.volume_ranking(W.window_volume(_u(spark, data_dir), length)), k)


def profit_leader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sliding windows each symbol led on profit, first and last time."""
    return W.leader_counts(profit_ranking(spark, data_dir), {
        "first_led": F.min("window_start"), "last_led": F.max("window_start")})


def volume_leader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.leader_counts(volume_ranking(spark, data_dir), {"total_volume": F.sum("volume")})


def idle_profit_windows(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    syms = _core(spark, data_dir, list_name)
    return W.idle_profit_windows(_u(spark, data_dir, syms), syms)


def idle_volume_windows(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    syms = _core(spark, data_dir, list_name)
    return W.idle_volume_windows(_u(spark, data_dir, syms), syms)


def combined_results(spark: SparkSession, data_dir: str, lists: tuple[str, ...] = ("core", "wide")) -> DataFrame:
    """Per-list window profits computed separately and stacked, duplicates kept."""
    parts = []
    for name in lists:
        prof = W.window_profit(_u(spark, data_dir, _core(spark, data_dir, name)))
        parts.append(prof.select(F.lit(name).alias("list_name"), *prof.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watchlist_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit ranking among each list's symbols, for every named list at once.

    Window profit is computed once for the symbols of any list and then
    joined to the (list, symbol) pairs.
    """
    members = Q.watchlist_members(read_watchlists(spark, data_dir))
    prof = W.window_profit(_u(spark, data_dir, members))
    ranked = W.profit_ranking(prof.join(members, "symbol"), ("list_name", "window_start"))
    return ranked.select("list_name", "window_start", "window_end", "symbol", "profit", "n", "rank")


def approx_volume_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from tickerlens.operators.leaders import volume_leaders
    return volume_leaders(_u(spark, data_dir), k)
