"""RSI analyses over the landed quotes and over stand-in series from events.

Each symbol's usable quotes are ordered by (ts, snapshot_id); the series
runs over all history.  See ``tickerlens.operators.rsi`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickerlens.functions.time import wall_clock_as_utc
from tickerlens.operators import quotes as Q
from tickerlens.operators import rsi as R
from tickerlens.operators import windows as W
from tickerlens.operators.backtest import rsi_trades, trade_results
from tickerlens.operators.signals import rsi_signals, signal_outcomes
from tickerlens.session import checkpoint_dir
from tickerlens.sources.events import hourly_closes, watched_event_bars
from tickerlens.sources.tables import read_events, read_quotes, read_watchlists

KEYS = ["symbol"]
ORDER = ["ts", "snapshot_id"]
CORE = "core"


def _series(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    u = Q.usable_quotes(read_quotes(spark, data_dir), symbols)
    return u.select("symbol", "ts", "snapshot_id", "close")


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's closes in (ts, snapshot_id) order, numbered 1, 2, 3 ..."""
    g = R.gains_losses(_series(spark, data_dir), KEYS, ORDER)
    return g.select("symbol", "ts", "snapshot_id", "close", F.col("n").alias("seq"))


def gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    g = R.gains_losses(_series(spark, data_dir), KEYS, ORDER)
    return g.select("symbol", "ts", "snapshot_id", "close", "n", "change", "gain", "loss")


def smoothed_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    s = R.smoothed(_series(spark, data_dir), KEYS, ORDER)
    return s.select("symbol", "ts", "snapshot_id", "close", "n", "avg_gain", "avg_loss")


def _rsi_rows(spark: SparkSession, data_dir: str, period: int = R.DEFAULT_PERIOD,
              symbols: list[str] | None = None) -> DataFrame:
    return R.rsi(_series(spark, data_dir, symbols), KEYS, ORDER, period=period)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI of every symbol after each of its quotes, period 10."""
    return _rsi_rows(spark, data_dir).select(
        "symbol", "ts", "snapshot_id", "close", "avg_gain", "avg_loss", "n", "ready", "rsi")


def rsi_custom_period(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    return _rsi_rows(spark, data_dir, period).select(
        "symbol", "ts", "snapshot_id", "avg_gain", "avg_loss", "n", "ready", "rsi")


def rsi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's RSI state after its last quote."""
    rows = _rsi_rows(spark, data_dir).select(
        "symbol", "ts", "snapshot_id", "close", "avg_gain", "avg_loss", "n", "ready", "rsi")
    last = R.latest(rows, KEYS, ORDER)
    return last.select("symbol", "ts", "close", "avg_gain", "avg_loss", "n", "ready", "rsi")


def rsi_readout(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    """Each watched symbol's latest RSI at every minute end, repeated when quiet."""
    syms = Q.watch_symbols(read_watchlists(spark, data_dir), list_name)
    rows = _rsi_rows(spark, data_dir, symbols=syms)
    return R.minute_readout(rows, ORDER, syms)


def rsi_zero_fill(spark: SparkSession, data_dir: str, list_name: str = CORE) -> DataFrame:
    """RSI where a snapshot lacking a watched symbol enters its series as close 0."""
    syms = Q.watch_symbols(read_watchlists(spark, data_dir), list_name)
    filled = Q.filled_snapshots(read_quotes(spark, data_dir), syms).select(
        "symbol", "ts", "snapshot_id", "present", "close")
    r = R.rsi(filled, KEYS, ORDER)
    return r.select("symbol", "ts", "snapshot_id", "present", "close", "avg_gain", "avg_loss", "n", "ready", "rsi")


def window_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's profit, volume and RSI side by side in every 10-minute window, with its ranks."""
    u = Q.usable_quotes(read_quotes(spark, data_dir)).select("symbol", "ts", "snapshot_id", "open", "close", "volume")
    return W.scorecard(R.rsi(u, KEYS, ORDER)).select(
        "window_start", "window_end", "symbol", "n", "profit", "profit_rank", "volume", "volume_rank", "rsi", "ready")


def rsi_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments at which a symbol turns overbought or oversold, and its price move in the hour after."""
    checkpoint_dir(spark)
    # The signals and the search for what followed them both read these rows.
    rows = _rsi_rows(spark, data_dir).select("symbol", "ts", "snapshot_id", "close", "ready", "rsi").checkpoint()
    # Placing the signals among the quotes reads them twice.
    signals = rsi_signals(rows).drop("ready").checkpoint()
    return signal_outcomes(signals, rows).select(
        "symbol", "snapshot_id", "ts", "zone", "rsi", "close", "exit_ts", "exit_close", "outcome")


def rsi_backtest(spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (7, 10, 14, 21)) -> DataFrame:
    """What trading every symbol on its own RSI would have earned, for several RSI periods at once."""
    keys = ["period", "symbol"]
    trades = rsi_trades(R.rsi(_series(spark, data_dir), KEYS, ORDER, period=periods), keys)
    return trade_results(trades, keys)


def rsi_events_hourly(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    """RSI of every event type over hourly bars, each closing at the value of the hour's last event."""
    r = R.rsi(hourly_closes(read_events(spark, data_dir)), ["event_type"], ["hour"], period=period)
    return r.select("event_type", "hour", "close", "n", "avg_gain", "avg_loss", "ready", "rsi")


def event_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI of the four stand-in symbols over hourly bars from events."""
    bars = watched_event_bars(read_events(spark, data_dir)).select("symbol", "ts", "close")
    r = R.rsi(bars, KEYS, ["ts"])
    return r.select("symbol", "ts", "close", "avg_gain", "avg_loss", "n", "ready", "rsi")


def event_user_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI over many short series: each event is a quote of its user."""
    e = read_events(spark, data_dir)
    e = e.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull()).dropDuplicates()
    if isinstance(e.schema["ts"].dataType, TimestampNTZType):
        e = e.withColumn("ts", wall_clock_as_utc("ts"))
    series = e.select("user_id", "event_id", "ts", F.col("value").alias("close"))
    r = R.rsi(series, ["user_id"], ["ts", "event_id", "close"])
    return r.select("user_id", "event_id", "ts", "close", "n", "avg_gain", "avg_loss", "ready", "rsi")
