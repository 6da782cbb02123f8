"""Trading each symbol on its own RSI: buy when oversold, sell when overbought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.asof import with_earlier
from tickerlens.operators.signals import ZONE_DECIMALS
from tickerlens.session import checkpoint_dir


def rsi_trades(rsi_rows: DataFrame, keys: list[str], buy_below: float = 30.0, sell_above: float = 70.0) -> DataFrame:
    """The rows at which a holding is bought or sold, with ``side`` and, for sales, ``paid``: the close it was bought at.

    Only ready rows with a close above 0 trade.  Buying and selling take turns:
    a row below ``buy_below`` buys unless the last row in either zone was
    below it too, and a row above ``sell_above`` sells if that one was below.
    """
    checkpoint_dir(rsi_rows.sparkSession)
    order = ["ts", "snapshot_id"]
    level = F.round("rsi", ZONE_DECIMALS)
    side = F.when(level < buy_below, "buy").when(level > sell_above, "sell")
    zoned = rsi_rows.where(F.col("ready") & (F.col("close") > 0)).select(*keys, *order, "close", side.alias("side"))
    zoned = zoned.where(F.col("side").isNotNull()).checkpoint()
    turns = with_earlier(zoned, keys, order, "side", "before")
    turns = turns.where((F.col("side") != F.col("before")) | (F.col("before").isNull() & (F.col("side") == "buy"))).drop("before")
    turns = turns.withColumn("bought", F.when(F.col("side") == "buy", F.col("close"))).checkpoint()
    earlier = with_earlier(turns, keys, order, "bought", "paid")
    return earlier.select(*keys, *order, "close", "side", F.when(F.col("side") == "sell", F.col("paid")).alias("paid"))


def trade_results(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Trades, wins and growth per key, and since when an unsold holding is held."""
    sold = F.col("side") == "sell"
    return trades.groupBy(*keys).agg(
        F.count_if(sold).alias("trades"), F.count_if(sold & (F.col("close") > F.col("paid"))).alias("wins"),
        F.coalesce(F.product(F.when(sold, F.col("close") / F.col("paid"))), F.lit(1.0)).alias("growth"),
        F.max_by(F.when(~sold, F.col("ts")), F.struct("ts", "snapshot_id")).alias("held_since"))
