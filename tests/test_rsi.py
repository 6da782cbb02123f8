"""RSI against a plain Python loop over each series, on built rows and on odd data."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_frame
from tickerlens.operators import rsi as R
from tickerlens.plans import quotes as QP
from tickerlens.plans import rsi as RP


def brute_rsi(rows: pd.DataFrame, keys: list[str], order: list[str], period: int = 10) -> pd.DataFrame:
    out = []
    for _, g in rows.sort_values(keys + order, kind="mergesort").groupby(keys, sort=False):
        G = L = 0.0
        prev = None
        for n, rec in enumerate(g.itertuples(index=False), start=1):
            close = rec.close
            change = 0.0 if prev is None else close - prev
            gain, loss = max(change, 0.0), max(-change, 0.0)
            if n == 1:
                G = L = 0.0
            elif n < period:
                G, L = G + gain, L + loss
            elif n == period:
                G, L = (G + gain) / period, (L + loss) / period
            else:
                G, L = ((period - 1) * G + gain) / period, ((period - 1) * L + loss) / period
            prev = close
            ready = n >= period
            rs = 0.0 if G == 0 else (100.0 if L == 0 else G / L)
            rsi = 100.0 - 100.0 / (1.0 + rs) if ready else 0.0
            d = rec._asdict()
            d.update(n=n, avg_gain=G, avg_loss=L, ready=ready, rsi=rsi)
            out.append(d)
    return pd.DataFrame(out)


def built_series(spark):
    t0 = dt.datetime(2026, 3, 2, 9, 30)
    rows = []
    # A rising series, a flat one, a single quote, and a noisy one with equal times.
    for i in range(25):
        rows.append(("UP", t0 + dt.timedelta(seconds=i), i, 10.0 + i))
        rows.append(("FLAT", t0 + dt.timedelta(seconds=i), i, 5.0))
    rows.append(("ONE", t0, 0, 3.0))
    vals = [7.0, 6.5, 7.25, 7.25, 0.0, 8.0, 7.5, 7.75, 9.0, 8.5, 8.25, 8.75, 10.0, 9.5, 9.75]
    for i, v in enumerate(vals):
        rows.append(("MIX", t0 + dt.timedelta(seconds=i // 3), 100 - i, v))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, snapshot_id long, close double")


@pytest.mark.parametrize("period", [10, 3])
def test_rsi_on_built_series(spark, period):
    series = built_series(spark)
    got = R.rsi(series, ["symbol"], ["ts", "snapshot_id"], period=period)
    cols = ["symbol", "ts", "snapshot_id", "close", "n", "avg_gain", "avg_loss", "ready", "rsi"]
    expect = brute_rsi(series.toPandas(), ["symbol"], ["ts", "snapshot_id"], period)
    assert_same_rows(spark_frame(got.select(*cols)), expect[cols])
    up = got.where("symbol = 'UP' and n = 25").first()
    assert up.rsi == pytest.approx(100.0 - 100.0 / 101.0)
    assert got.where("symbol = 'FLAT'").agg({"rsi": "max"}).first()[0] == 0.0


def test_rsi_on_odd_quotes(spark, odd_dir):
    got = RP.rsi(spark, odd_dir)
    u = spark_frame(QP.last_quote(spark, odd_dir).select("symbol", "ts", "snapshot_id", "close"))
    expect = brute_rsi(u, ["symbol"], ["ts", "snapshot_id"])
    cols = ["symbol", "ts", "snapshot_id", "close", "n", "avg_gain", "avg_loss", "ready", "rsi"]
    assert_same_rows(spark_frame(got.select(*cols)), expect[cols], float_tol=1e-7)


def test_rsi_latest_is_last_row(spark, odd_dir):
    full = spark_frame(RP.rsi(spark, odd_dir))
    last = full.sort_values(["symbol", "ts", "snapshot_id"]).groupby("symbol").tail(1)
    got = spark_frame(RP.rsi_latest(spark, odd_dir))
    cols = ["symbol", "ts", "close", "avg_gain", "avg_loss", "n", "ready", "rsi"]
    assert_same_rows(got[cols], last[cols])


def test_rsi_readout_matches_asof_fill(spark, odd_dir):
    from tickerlens.operators.quotes import watch_symbols
    from tickerlens.sources.tables import read_watchlists
    syms = [r.symbol for r in watch_symbols(read_watchlists(spark, odd_dir), "core").collect()]
    rows = spark_frame(RP.rsi(spark, odd_dir))
    rows = rows[rows.symbol.isin(syms)].sort_values(["ts", "snapshot_id"], kind="mergesort")
    last_end = rows.ts.max().floor("min") + pd.Timedelta(minutes=1)
    parts = []
    for sym, g in rows.groupby("symbol"):
        first_end = g.ts.min().floor("min") + pd.Timedelta(minutes=1)
        grid = pd.DataFrame({"minute_end": pd.date_range(first_end, last_end, freq="min")})
        grid["minute_end"] = grid.minute_end.astype(g.ts.dtype)
        m = pd.merge_asof(grid, g, left_on="minute_end", right_on="ts", direction="backward",
                          allow_exact_matches=False)
        parts.append(m.assign(symbol=sym))
    cols = ["symbol", "minute_end", "close", "avg_gain", "avg_loss", "n", "ready", "rsi"]
    expect = pd.concat(parts)[cols]
    expect["n"] = expect["n"].astype("int64")
    expect["ready"] = expect["ready"].astype(bool)
    got = spark_frame(RP.rsi_readout(spark, odd_dir))
    assert_same_rows(got[cols], expect)


def test_rsi_of_a_long_flat_series_stays(spark):
    closes = [10 + (i * 7 % 5) for i in range(12)] + [12.0] * 10_000
    series = spark.createDataFrame([("AA", i, float(c)) for i, c in enumerate(closes)], "symbol string, ts long, close double")
    rows = {r.ts: r.rsi for r in R.rsi(series, ["symbol"], ["ts"]).collect()}
    assert 0 < rows[13] < 100
    assert all(abs(rows[i] - rows[13]) < 1e-6 for i in range(13, len(closes)))


def test_rsi_goes_on_from_a_saved_state(spark):
    order = ["ts", "snapshot_id"]
    series = built_series(spark)
    early = "ts < timestamp'2026-03-02 09:30:03'"
    state = R.latest(R.rsi(series.where(early), ["symbol"], order), ["symbol"], order)
    got = R.rsi(series.where(f"not {early}"), ["symbol"], order, state=state.select("symbol", "close", "n", "avg_gain", "avg_loss"))
    cols = ["symbol", "ts", "snapshot_id", "close", "n", "avg_gain", "avg_loss", "ready", "rsi"]
    expect = brute_rsi(series.toPandas(), ["symbol"], order)
    later = expect[expect.ts >= dt.datetime(2026, 3, 2, 9, 30, 3)]
    assert_same_rows(spark_frame(got.select(*cols)), later[cols])


def test_several_periods_leave_the_ordered_rows_in_place(spark):
    """One layout serves all periods, and no join shuffles it again; series without a name or without rows stay as they are."""
    order = ["ts", "snapshot_id"]
    series = built_series(spark)
    unnamed = series.where("symbol = 'MIX'").withColumn("symbol", F.lit(None).cast("string"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables of any size are then joined as large ones
    try:
        got = R.rsi(series.unionByName(unnamed), ["symbol"], order, period=(3, 10))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
        rows = spark_frame(got)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    cols = ["symbol", "ts", "snapshot_id", "close", "n", "avg_gain", "avg_loss", "ready", "rsi"]
    for period in (3, 10):
        expect = brute_rsi(series.toPandas(), ["symbol"], order, period)[cols]
        of_period = rows[rows.period == period]
        assert_same_rows(of_period[of_period.symbol.notna()][cols], expect)
        assert_same_rows(of_period[of_period.symbol.isna()][cols[1:]], expect[expect.symbol == "MIX"][cols[1:]])
    assert R.rsi(series.limit(0), ["symbol"], order, period=(3, 10)).isEmpty()
