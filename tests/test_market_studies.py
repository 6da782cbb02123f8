"""Alike symbols, faulty prices and RSI trading against plain Python loops."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, spark_frame
from tickerlens.operators import correlation as C
from tickerlens.operators.backtest import rsi_trades, trade_results
from tickerlens.plans import quotes as QP
from tickerlens.plans import rsi as RP


@pytest.fixture(scope="module")
def usable(spark, odd_dir):
    return spark_frame(QP.last_quote(spark, odd_dir)).sort_values(["symbol", "ts", "snapshot_id"]).reset_index(drop=True)


def brute_glitches(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for symbol, g in rows.groupby("symbol"):
        for field in ("open", "close"):
            prices = g[field].tolist()
            for i, (r, price) in enumerate(zip(g.itertuples(), prices)):
                near = [p for p in prices[:i] if p > 0][-5:] + [p for p in prices[i + 1:] if p > 0][:5]
                typical = float(np.median(near)) if len(near) >= 3 else None
                reason = ("no_price" if price <= 0 else None if typical is None else "too_high" if price > 10 * typical
                          else "too_low" if 10 * price < typical else None)
                if reason:
                    out.append((r.snapshot_id, symbol, field, r.ts, price, typical, reason))
    return pd.DataFrame(out, columns=["snapshot_id", "symbol", "field", "ts", "price", "typical", "reason"])


def test_price_glitches(spark, odd_dir, usable, tmp_path):
    want = brute_glitches(usable)
    assert len(want) > 0
    assert_same_rows(spark_frame(QP.price_glitches(spark, odd_dir, str(tmp_path))), want)
    clean = spark_frame(spark.read.parquet(str(tmp_path / "clean")))
    bad = set(zip(want.snapshot_id, want.symbol))
    assert_same_rows(clean, usable[[k not in bad for k in zip(usable.snapshot_id, usable.symbol)]])


def brute_alike(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    last = rows[rows.close > 0].assign(hour=rows.ts.dt.floor("h")).groupby(["symbol", "hour"]).close.last()
    changes = {s: {} for s in rows.symbol}
    for (symbol, hour), close in last.items():
        before = last.get((symbol, hour - pd.Timedelta(hours=1)))
        if before is not None:
            changes[symbol][hour] = close / before - 1
    found = []
    for a, b in combinations(sorted(changes), 2):
        hours = sorted(changes[a].keys() & changes[b].keys())
        x, y = [changes[a][h] for h in hours], [changes[b][h] for h in hours]
        if len(hours) >= least and len(set(x)) > 1 and len(set(y)) > 1:
            r = float(np.corrcoef(x, y)[0, 1])
            found += [(a, b, r, len(hours)), (b, a, r, len(hours))]
    out = pd.DataFrame(found, columns=["symbol", "other", "correlation", "hours"])
    out = out.assign(level=-out.correlation.round(6)).sort_values(["symbol", "level", "other"])
    out["rank"] = out.groupby("symbol").cumcount() + 1
    return out[out["rank"] <= 10].drop(columns="level")


@pytest.mark.parametrize("block", [128, 4])
def test_correlated_symbols(spark, monkeypatch, block):
    """Made-up prices: related and unrelated symbols, a flat one, one that grows evenly, short ones and equal ones."""
    monkeypatch.setattr(C, "BLOCK", block)
    rng = np.random.default_rng(3)
    common = rng.normal(0, 0.01, 60)
    rows = []
    for i in range(18):
        moves = common * (i % 3) + rng.normal(0, 0.01, 60)
        prices = {14: np.full(60, 5.0), 15: 2.0 ** np.arange(60)}.get(i, 100 * np.cumprod(1 + moves))
        name = f"S{i}" if i % 2 else f"É{i}"
        for hour in range(20 if i == 16 else 60):
            if rng.random() < 0.95 or i == 15:
                at = dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour, minutes=int(rng.integers(0, 59)))
                rows.append((hour, name, at, float(prices[hour])))
                if i == 3:
                    rows.append((hour, "TWIN", at, float(prices[hour])))
    frame = pd.DataFrame(rows, columns=["snapshot_id", "symbol", "ts", "close"])
    got = spark_frame(C.most_alike(C.hourly_changes(spark.createDataFrame(frame))))
    want = brute_alike(frame, 30)
    assert want["rank"].max() == 10 and "TWIN" in set(want.symbol)
    assert not {"É14", "S15", "É16"} & set(got.symbol)
    assert_same_rows(got, want)


def test_correlations_of_landed_quotes(spark, sf_small):
    rows = spark_frame(QP.last_quote(spark, sf_small)).sort_values(["symbol", "ts", "snapshot_id"])
    assert_same_rows(spark_frame(QP.correlated_symbols(spark, sf_small)), brute_alike(rows, 30))


def brute_trades(rows: pd.DataFrame) -> list[tuple]:
    out = []
    for symbol, g in rows.groupby("symbol"):
        held, since, bought, trades, wins, growth = None, None, False, 0, 0, 1.0
        for r in g.itertuples():
            if not r.ready or r.close <= 0:
                continue
            if held is None and round(r.rsi, 6) < 30:
                held, since, bought = r.close, r.ts, True
            elif held is not None and round(r.rsi, 6) > 70:
                trades, wins, growth = trades + 1, wins + (r.close > held), growth * r.close / held
                held, since = None, None
        if bought:
            out.append((symbol, trades, wins, growth, since))
    return out


def test_rsi_backtest(spark, odd_dir, usable):
    want = []
    for period in (7, 10, 14, 21):
        rows = spark_frame(RP.rsi_custom_period(spark, odd_dir, period)).merge(usable[["symbol", "snapshot_id", "close"]])
        want += [(period, *t) for t in brute_trades(rows.sort_values(["symbol", "ts", "snapshot_id"]))]
    want = pd.DataFrame(want, columns=["period", "symbol", "trades", "wins", "growth", "held_since"])
    assert want.trades.sum() > 0 and want.held_since.notna().any()
    want["held_since"] = pd.to_datetime(want.held_since)
    assert_same_rows(spark_frame(RP.rsi_backtest(spark, odd_dir)), want)


def test_trades_take_turns(spark):
    start = dt.datetime(2026, 3, 2, 9)
    levels = [80.0, 20.0, 10.0, 50.0, 75.0, 90.0, 25.0, 71.0, 5.0, 29.9999999]
    closes = [9.0, 10.0, 5.0, 7.0, 20.0, 30.0, 8.0, 4.0, 0.0, 6.0]
    rows = spark.createDataFrame([("A", start + dt.timedelta(hours=i), i, c, True, v) for i, (c, v) in enumerate(zip(closes, levels))]
                                 + [("B", start, 1, 3.0, False, 0.0)],
                                 "symbol string, ts timestamp, snapshot_id long, close double, ready boolean, rsi double")
    assert [tuple(r) for r in trade_results(rsi_trades(rows, ["symbol"]), ["symbol"]).collect()] == [("A", 2, 1, 1.0, None)]
