"""Nightly upkeep of a table of daily price bars from the feed files of one day.

Each run reads only the files that arrived on its date.  It stores what they
add to every (symbol, day) as part bars, then renews the days that they touch,
earlier ones included, from the part bars of all runs.  A run replaces its own
part bars, so running a date again changes nothing, and a run that was cut
short is mended by running it again.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.quotes import merged_bars, part_bars
from tickerlens.reports.jobs import FEED_ORDER, feed_quotes, quarantine
from tickerlens.sources import feed as FD


def read_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored bars, with the dates of the first and last run that brought a quote of each."""
    return spark.read.parquet(os.path.join(table_dir, "bars")).select(
        "symbol", "day", "open", "high", "low", "close", "volume", "n", "first_run", "last_run")


def update_daily_bars(spark: SparkSession, feed_dir: str, run: date, table_dir: str, files: DataFrame | None = None) -> list[date]:
    """Add the feed files that arrived on ``run`` to the bars below ``table_dir``; returns the days renewed.

    Rejected lines go to ``<table_dir>/rejected/<run>/rejects`` with their reason.
    To catch up on several dates, list the feed once with ``list_feed`` and pass it as ``files``.
    """
    validated = FD.validate_lines(FD.scan_feed(spark, feed_dir, day=run, files=files), missing=None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(validated, os.path.join(table_dir, "rejected", str(run)), "quarantine")
        new = part_bars(feed_quotes(validated), tuple(FEED_ORDER))
        parts = os.path.join(table_dir, "parts")
        own = os.path.join(parts, f"run={run}")
        new.write.mode("overwrite").partitionBy("day").parquet(own)
    finally:
        validated.unpersist()
    days = [r.day for r in spark.read.schema(new.schema).parquet(own).select("day").distinct().collect()]
    if days:
        stored = spark.read.schema(new.schema.add("run", "date")).parquet(parts).where(F.col("day").isin(days))
        bars = merged_bars(stored, F.min("run").alias("first_run"), F.max("run").alias("last_run"))
        (bars.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(os.path.join(table_dir, "bars")))
    return sorted(days)
