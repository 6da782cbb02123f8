"""Readers for the landed tables of a data folder.

Every reader takes the folder as an argument and returns a lazy DataFrame;
column pruning and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlens.session import set_results


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_results(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quotes: snapshot_id, position, symbol, timestamp, price_data, received_at."""
    return read_table(spark, data_dir, "quotes")


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named watchlists: list_name, symbol, position, added_at."""
    return read_table(spark, data_dir, "watchlists")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as a table: line_id, file_name, line_no, file_time, value.

    Validating and parsing a line is CPU work; see ``spread``.
    """
    return spread(read_table(spark, data_dir, "feed_lines"))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before CPU-heavy work on each row (JSON parsing), if too few tasks would read them.

    A small table written as one row group is otherwise read by a single task.
    Tables with a split for every core are left as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared events table: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, data_dir, "events")
