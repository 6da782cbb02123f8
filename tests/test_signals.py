"""Scorecard, RSI signals and redelivered files against plain pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from compare import assert_same_rows, spark_frame
from tickerlens.operators import deliveries as D
from tickerlens.operators import signals as S
from tickerlens.plans import feed as FP
from tickerlens.plans import quotes as QP
from tickerlens.plans import rsi as RP


@pytest.fixture(scope="module")
def rsi_rows(spark, odd_dir):
    return spark_frame(RP.rsi(spark, odd_dir)).sort_values(["symbol", "ts", "snapshot_id"]).reset_index(drop=True)


def test_scorecard_joins_the_three_analyses(spark, odd_dir, rsi_rows):
    key = ["window_start", "symbol"]
    volume = spark_frame(QP.volume_ranking(spark, odd_dir)).rename(columns={"rank": "volume_rank"})
    profit = spark_frame(QP.profit_ranking(spark, odd_dir)).rename(columns={"rank": "profit_rank"})
    last = rsi_rows.assign(window_start=rsi_rows.ts.dt.floor("10min")).groupby(key).tail(1)
    last = last.assign(window_start=last.ts.dt.floor("10min"))
    want = volume.merge(profit[[*key, "profit", "profit_rank"]], on=key).merge(last[[*key, "rsi", "ready"]], on=key)
    assert len(want) == len(volume) > 0
    assert_same_rows(spark_frame(RP.window_scorecard(spark, odd_dir)), want)


def brute_outcomes(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for symbol, g in rows.groupby("symbol"):
        before = "none"
        for r in g.itertuples():
            level = round(r.rsi, 6)
            zone = "none" if not r.ready else "oversold" if level < 30 else "overbought" if level > 70 else "none"
            if zone not in ("none", before):
                after = g[(g.ts > r.ts) & (g.ts <= r.ts + pd.Timedelta(hours=1))].tail(1)
                exit_ts, exit_close = (after.ts.iloc[0], after.close.iloc[0]) if len(after) else (pd.NaT, None)
                move = exit_close / r.close - 1 if len(after) and r.close else None
                out.append((symbol, r.snapshot_id, r.ts, zone, r.rsi, r.close, exit_ts, exit_close, move))
            before = zone
    return pd.DataFrame(out, columns=["symbol", "snapshot_id", "ts", "zone", "rsi", "close", "exit_ts", "exit_close", "outcome"])


def test_signal_outcomes(spark, odd_dir, rsi_rows):
    want = brute_outcomes(rsi_rows)
    assert set(want.zone) == {"oversold", "overbought"}
    got = RP.rsi_signal_outcomes(spark, odd_dir)
    assert "_zone_before" not in got._jdf.queryExecution().executedPlan().toString()  # signals are found once, not for each use
    assert_same_rows(spark_frame(got), want)


def test_signals_across_hours_and_ties(spark):
    """A zone that lasts over quiet hours gives one signal; equal times fall back to the snapshot."""
    t = dt.datetime(2026, 3, 2, 9, 59)
    hour = dt.timedelta(hours=1)
    rows = spark.createDataFrame([
        ("A", t, 1, 10.0, True, 80.0), ("A", t + hour, 2, 11.0, True, 80.0), ("A", t + hour, 3, 12.0, True, 50.0),
        ("A", t + 5 * hour, 4, 0.0, True, 20.0), ("A", t + 5 * hour, 5, 9.0, True, 70.0), ("A", t + 6 * hour, 6, 8.0, False, 0.0),
    ], "symbol string, ts timestamp, snapshot_id long, close double, ready boolean, rsi double")
    got = {r.snapshot_id: (r.zone, r.exit_close, r.outcome) for r in S.signal_outcomes(S.rsi_signals(rows), rows).collect()}
    assert got == {1: ("overbought", 12.0, pytest.approx(0.2)), 4: ("oversold", 8.0, None)}


def test_hourly_event_rsi_equals_the_stand_in_bars(spark, odd_dir):
    got = RP.rsi_events_hourly(spark, odd_dir, period=10).where("event_type = 'click'").toPandas().sort_values("hour")
    want = RP.event_rsi(spark, odd_dir).where("symbol = 'MSFT'").toPandas().sort_values("ts")
    assert len(got) == len(want) > 0
    assert got.rsi.tolist() == pytest.approx(want.rsi.tolist())
    assert got.close.tolist() == want.close.tolist()


@pytest.mark.parametrize("block", [100_000, 2])
def test_redelivered_files(spark, odd_dir, monkeypatch, block):
    monkeypatch.setattr(D, "BLOCK", block)
    lines = spark.read.parquet(f"{odd_dir}/feed_lines.parquet").toPandas().sort_values(["file_name", "line_no"])
    quotes = FP.feed_last_quote(spark, odd_dir).toPandas().merge(lines[["line_id", "file_name"]], on="line_id")
    files = lines.groupby("file_name").agg(file_time=("file_time", "min"), text=("value", tuple)).reset_index()
    want = []
    for text, g in files.sort_values(["file_time", "file_name"]).groupby("text"):
        first = g.iloc[0]
        for f in g.iloc[1:].itertuples():
            own = quotes[quotes.file_name == f.file_name]
            want.append((f.file_name, f.file_time, first.file_name, first.file_time, len(text), len(own), float(own.volume.sum())))
    want = pd.DataFrame(want, columns=["file_name", "file_time", "original_name", "original_time", "lines", "quotes", "volume"])
    assert len(want) > 0
    assert_same_rows(spark_frame(FP.redelivered_files(spark, odd_dir)), want)
