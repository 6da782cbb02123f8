"""Analyses of the raw feed held as a table of lines (line_id, file_name, line_no, file_time, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import deliveries as D
from tickerlens.sources import feed as FD
from tickerlens.sources.tables import read_feed_lines


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.validate_lines(read_feed_lines(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not a usable JSON array of quotes, with the reason."""
    return FD.rejects(_validated(spark, data_dir))


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote records, one per element with a symbol, of every accepted line."""
    q = FD.parsed_quotes(_validated(spark, data_dir))
    return q.select("line_id", "element", "symbol", "ts", *FD.PRICE_FIELDS)


def feed_last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and symbol, the last element of the array, whatever its timestamp."""
    q = FD.parsed_quotes(_validated(spark, data_dir), last_only=True)
    return q.select("line_id", "element", "symbol", "ts", *FD.PRICE_FIELDS)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.reject_summary(_validated(spark, data_dir))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten feed lines in arrival order, printed to the console."""
    return FD.preview(read_feed_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered again under another name, with the quotes and volume that reports count twice for them."""
    return D.redelivered_files(read_feed_lines(spark, data_dir)).select(
        "file_name", "file_time", "original_name", "original_time", "lines", "quotes", "volume")
