"""Feed files that were delivered more than once under different names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.sources import feed as FD

#: Lines of a file that are numbered in one go; a longer file is spread over several tasks.
BLOCK = 100_000


def file_contents(lines: DataFrame) -> DataFrame:
    """One row per file: its time, its number of lines and a 128-bit digest of its lines in order.

    The digest adds up two hashes of each line and its place, so no task has to hold a whole file.
    """
    blocks = lines.select("file_name", "file_time", "line_no", "value", F.floor(F.col("line_no") / BLOCK).alias("block"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file_name", "block").orderBy("line_no", "value")
    placed = blocks.withColumn("place", F.row_number().over(inside)).join(before, ["file_name", "block"])
    place = F.col("place") + F.col("before")
    digest = [F.sum(F.xxhash64(F.lit(seed), place, "value").cast("decimal(20,0)")).alias(f"digest{seed}") for seed in (1, 2)]
    return placed.groupBy("file_name").agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"), *digest)


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files equal to an earlier one, with that original and the quotes and volume they count again.

    The original is the first of equal files by (file_time, file_name).  Only
    the lines of later copies are parsed.
    """
    files = file_contents(lines)
    same = ["lines", "digest1", "digest2"]
    firsts = files.groupBy(*same).agg(F.min(F.struct("file_time", "file_name")).alias("first"), F.count(F.lit(1)).alias("files"))
    copies = (files.join(firsts.where("files > 1"), same).where(F.col("file_name") != F.col("first.file_name"))
              .select("file_name", "file_time", F.col("first.file_name").alias("original_name"),
                      F.col("first.file_time").alias("original_time"), "lines"))
    repeated = lines.join(copies.select("file_name"), "file_name", "left_semi")
    quotes = FD.parsed_quotes(FD.validate_lines(repeated), last_only=True, line_cols=("file_name",))
    counted = quotes.groupBy("file_name").agg(F.count(F.lit(1)).alias("quotes"), F.sum("volume").alias("volume"))
    return copies.join(counted, "file_name", "left").na.fill({"quotes": 0, "volume": 0.0})
