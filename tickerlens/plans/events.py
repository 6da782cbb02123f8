"""Analyses on stand-in bars derived from the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import windows as W
from tickerlens.sources.events import event_bars as _event_bars
from tickerlens.sources.events import watched_event_bars
from tickerlens.sources.tables import read_events


def event_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per event type and hour, the hour relabelled as a minute."""
    return _event_bars(read_events(spark, data_dir))


def event_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit ranking of the four stand-in symbols per sliding 10-minute window."""
    bars = watched_event_bars(read_events(spark, data_dir))
    return W.profit_ranking(W.window_profit(bars))


def event_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = watched_event_bars(read_events(spark, data_dir))
    return W.volume_ranking(W.window_volume(bars))
