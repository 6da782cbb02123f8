"""Report lines and jobs on a small made-up feed, and long watchlists."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickerlens.operators import quotes as Q
from tickerlens.operators import windows as W

START = dt.datetime(2026, 3, 2, 9, 30)


def write_feed(folder):
    folder.mkdir()
    lines = []
    for i in range(15):
        at = (START + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S")
        lines.append(json.dumps([{"symbol": s, "timestamp": at, "priceData": {"open": 1, "close": 1 + i % 2 + n, "volume": 10}}
                                 for n, s in enumerate(("AA", "BB"))]))
    (folder / "day.json").write_text("\n".join(lines) + "\n")


def watchlist(spark, symbols):
    return spark.createDataFrame([("core", s) for s in symbols], "list_name string, symbol string")


def test_long_watchlist(spark):
    quotes = spark.range(300).select(
        (F.col("id") % 100).alias("snapshot_id"), F.lit(0).alias("position"), F.concat(F.lit("S"), F.col("id") * 1000).alias("symbol"),
        F.lit(START).alias("timestamp"), F.expr("named_struct('open', 1D, 'high', 1D, 'low', 1D, 'close', 2D, 'volume', 1D)").alias("price_data"),
        F.lit(START).alias("received_at"))
    lists = spark.range(150_000).select(F.lit("core").alias("list_name"), F.concat(F.lit("S"), "id").alias("symbol"))
    assert Q.watchlist_quotes(quotes, lists).count() == 150
    idle = W.idle_volume_windows(Q.usable_quotes(quotes), Q.watch_symbols(lists))
    assert idle.agg(F.count("*"), F.sum("n")).first()[:] == (150_000, 150)


def test_usable_quotes_are_aggregated_by_hash(spark, sf_small):
    from tickerlens.plans.quotes import last_quote
    assert "SortAggregate" not in last_quote(spark, sf_small)._jdf.queryExecution().toString()


def test_time_grid_is_spread_over_tasks(spark):
    bounds = spark.createDataFrame([(START, START + dt.timedelta(days=20))], "lo timestamp, hi timestamp")
    grid = W.symbol_times(bounds, ["AA", "BB"], 60, "minute")
    assert grid.count() == grid.distinct().count() == 2 * (20 * 1440 + 1)
    assert grid.select(F.spark_partition_id()).distinct().count() > 1
