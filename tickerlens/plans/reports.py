"""Report lines computed from the landed quote tables (watchlist ``core``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import quotes as Q
from tickerlens.operators import windows as W
from tickerlens.plans.rsi import rsi_readout
from tickerlens.reports import lines as L
from tickerlens.sources.tables import read_quotes, read_watchlists


def _watched(spark: SparkSession, data_dir: str, list_name: str):
    syms = Q.watch_symbols(read_watchlists(spark, data_dir), list_name)
    return Q.usable_quotes(read_quotes(spark, data_dir), syms), syms


def profit_report_lines(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """For each sliding window, every watched symbol's profit line, best first."""
    u, syms = _watched(spark, data_dir, list_name)
    return L.profit_lines(W.idle_profit_windows(u, syms))


def volume_report_lines(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    u, syms = _watched(spark, data_dir, list_name)
    return L.volume_lines(W.idle_volume_windows(u, syms))


def rsi_report_lines(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    return L.rsi_lines(rsi_readout(spark, data_dir, list_name))
