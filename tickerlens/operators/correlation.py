"""Which symbols' prices move alike, from their hourly changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.functions.time import floor_time
from tickerlens.session import checkpoint_dir

ship_by_value(__name__)

#: Symbols per block; each task compares two blocks.
BLOCK = 128
LEVEL_DECIMALS = 6


def hourly_changes(quotes: DataFrame) -> DataFrame:
    """Relative change of each symbol's last close from one hour to the next, where both hours have one."""
    closes = quotes.where(F.col("close") > 0).groupBy("symbol", F.floor(F.unix_seconds(floor_time("ts", 3600)) / 3600).alias("hour")).agg(
        F.max_by("close", F.struct("ts", "snapshot_id")).alias("close"))
    before = Window.partitionBy("symbol").orderBy("hour")
    seen = closes.withColumn("last_hour", F.lag("hour").over(before)).withColumn("last_close", F.lag("close").over(before))
    return seen.where(F.col("last_hour") == F.col("hour") - 1).select(
        "symbol", "hour", (F.col("close") / F.col("last_close") - 1).alias("change"))


def _grid(rows: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes by symbol and hour, 0 where there is none, and where there is one."""
    values = np.zeros((len(rows), len(hours)))
    there = np.zeros_like(values)
    for i, (at, change) in enumerate(zip(rows["hours"], rows["changes"])):
        places = np.searchsorted(hours, at)
        values[i, places], there[i, places] = change, 1.0
    return values, there


def pearson(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of ``x`` with every row of ``y`` over their common columns, and the number of these.

    NaN with fewer than ``least`` common columns, or if one side is constant there.
    """
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = n * ((x * x) @ in_y.T), n * (in_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    r[(n < least) | (square_x == 0) | (square_y == 0)] = np.nan
    # Sums cannot tell a constant from a very small spread around a large mean: look at those pairs' values.
    unsure = (n >= least) & (square_x > 0) & (square_y > 0) & ((spread_x <= 1e-7 * square_x) | (spread_y <= 1e-7 * square_y))
    for i, j in zip(*np.nonzero(unsure)):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        r[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.clip(r, -1.0, 1.0), n


def most_alike(changes: DataFrame, k: int = 10, least_hours: int = 30) -> DataFrame:
    """Each symbol's ``k`` most correlated others: symbol, other, correlation, hours and rank.

    Symbols are dealt into blocks, and a task multiplies two blocks' changes as
    matrices.  It passes on only the best ``k`` partners of each of its symbols,
    so all pairs are compared but few are shuffled.
    """
    spark = changes.sparkSession
    checkpoint_dir(spark)
    series = changes.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("hour", "change"))).alias("s"))
    series = series.where(F.size("s") >= least_hours).select(
        "symbol", F.col("s.hour").alias("hours"), F.col("s.change").alias("changes")).checkpoint()
    blocks = max(1, -(-series.count() // BLOCK))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    partners = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = series.withColumn("block", block).withColumn("partner", partners).select(
        F.least("block", "partner").alias("lo"), F.greatest("block", "partner").alias("hi"), "block", "symbol", "hours", "changes")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lo, hi = rows["lo"].iloc[0], rows["hi"].iloc[0]
        left, right = rows[rows["block"] == lo], rows[rows["block"] == hi]
        hours = np.unique(np.concatenate(rows["hours"].to_list()))
        r, n = pearson(*_grid(left, hours), *_grid(right, hours), least_hours)
        names, others = left["symbol"].to_numpy(), right["symbol"].to_numpy()
        i, j = np.nonzero(~np.isnan(r) & (names[:, None] != others[None, :]))
        pairs = pd.DataFrame({"symbol": names[i], "other": others[j], "correlation": r[i, j], "hours": n[i, j].astype("int64")})
        if lo != hi:
            pairs = pd.concat([pairs, pairs.rename(columns={"symbol": "other", "other": "symbol"})])
        pairs["level"] = pairs["correlation"].round(LEVEL_DECIMALS)
        best = pairs.sort_values(["level", "other"], ascending=[False, True]).groupby("symbol").head(k)
        return best[["symbol", "other", "correlation", "hours", "level"]]

    best = sides.groupBy("lo", "hi").applyInPandas(
        compare, "symbol string, other string, correlation double, hours long, level double")
    by_level = Window.partitionBy("symbol").orderBy(F.desc("level"), "other")
    return best.withColumn("rank", F.row_number().over(by_level)).where(F.col("rank") <= k).drop("level")
