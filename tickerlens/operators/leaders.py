"""Top symbols by total traded volume over all history.

The per-symbol totals are exact: a partial sum per task, then one row per
symbol after the shuffle, so the hot symbol is combined map-side.  The top
k is taken with a distributed take-ordered (each task keeps its k best), so
no step holds more than k rows per task.  Exact totals meet any stated
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def volume_leaders(u: DataFrame, k: int = 10) -> DataFrame:
    totals = u.groupBy("symbol").agg(F.sum("volume").alias("est_volume"))
    top = totals.orderBy(F.col("est_volume").desc_nulls_last(), F.col("symbol").asc()).limit(k)
    # Ranking k rows: a single small partition by construction.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("est_volume").desc_nulls_last(), F.col("symbol").asc())))
    return ranked.select("symbol", "est_volume", "rank")
