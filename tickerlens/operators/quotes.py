"""Landed quotes: replay removal, typed bars, the usable quotes and watchlists.

The usable quotes (``U``) are what every analysis reads: one row per
(snapshot_id, symbol), where a symbol repeated within a snapshot keeps its
last array element (highest ``position``) whatever its timestamp, and a
missing price or volume counts as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
#: Watched symbols: a Python list, or a table with a column ``symbol``.
Symbols = list[str] | DataFrame

U_COLUMNS = ["snapshot_id", "position", "symbol", "ts", *PRICE_FIELDS, "received_at"]


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """Keep one row per (snapshot_id, position); rows equal on that key are copies."""
    return quotes.dropDuplicates(["snapshot_id", "position"])


def _complete(quotes: DataFrame) -> DataFrame:
    return quotes.where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("price_data").isNotNull())


def _flatten(missing: float | None = 0.0) -> list[Column]:
    return [F.coalesce(F.col(f"price_data.{f}"), F.lit(missing)).cast("double").alias(f) for f in PRICE_FIELDS]


def typed_bars(quotes: DataFrame) -> DataFrame:
    """Each landed quote once, with a time and five plain doubles (null -> 0.0)."""
    kept = dedup_quotes(_complete(quotes))
    return kept.select(
        "snapshot_id", "position", "symbol", F.col("timestamp").alias("ts"),
        *_flatten(), "received_at")


def symbol_table(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Symbols as a table with one column, each once; a list or a frame with a column ``symbol``."""
    if not isinstance(symbols, DataFrame):
        symbols = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return symbols.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def listed(rows: DataFrame, symbols: Symbols) -> DataFrame:
    """The rows whose symbol is listed.  A Python list reaches the scan as a pushed filter."""
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol"), "symbol", "left_semi").select(rows.columns)
    return rows.where(F.col("symbol").isin(list(symbols)))


def usable_quotes(quotes: DataFrame, symbols: Symbols | None = None, missing: float | None = 0.0) -> DataFrame:
    """One quote per (snapshot_id, symbol): the highest position wins.  A missing number reads as ``missing``.

    Copies of a quote share (snapshot_id, position) and every value, so the
    highest-position pick also removes replays; the partial aggregation does
    that before the shuffle.  Each column is picked by itself: that keeps the
    aggregation hash-based and lets unused columns be pruned from the scan.
    """
    src = _complete(quotes)
    if symbols is not None:
        src = listed(src, symbols)
    flat = src.select("snapshot_id", "symbol", "position", F.col("timestamp").alias("ts"), *_flatten(missing), "received_at")
    best = flat.groupBy("snapshot_id", "symbol").agg(
        F.max("position").alias("last"), *[F.max_by(c, "position").alias(c) for c in ("ts", *PRICE_FIELDS, "received_at")])
    return best.withColumnRenamed("last", "position").select(*U_COLUMNS)


def watch_symbols(watchlists: DataFrame, list_name: str = "core") -> DataFrame:
    """Distinct non-null symbols of a named list, exactly as written, as a table of any length."""
    return watchlists.where((F.col("list_name") == list_name) & F.col("symbol").isNotNull()).select("symbol").distinct()


def watchlist_quotes(quotes: DataFrame, watchlists: DataFrame, list_name: str = "core") -> DataFrame:
    """Usable quotes of the symbols on one list, matched exactly."""
    return usable_quotes(quotes, watch_symbols(watchlists, list_name))


def watchlist_members(watchlists: DataFrame, list_names: list[str] | None = None) -> DataFrame:
    """(list_name, symbol) pairs, each once, without null symbols."""
    w = watchlists.where(F.col("symbol").isNotNull())
    if list_names is not None:
        w = w.where(F.col("list_name").isin(list_names))
    return w.select("list_name", "symbol").distinct()


def filled_snapshots(quotes: DataFrame, symbols: Symbols) -> DataFrame:
    """Every snapshot times every watched symbol, with zero placeholders."""
    u = usable_quotes(quotes)
    snapshots = u.groupBy("snapshot_id").agg(F.max("ts").alias("snap_ts"))
    grid = snapshots.crossJoin(symbol_table(quotes.sparkSession, symbols))
    own = u.select("snapshot_id", "symbol", "ts", *PRICE_FIELDS, F.lit(True).alias("present"))
    return grid.join(own, ["snapshot_id", "symbol"], "left").select(
        "snapshot_id", "symbol", F.coalesce("ts", "snap_ts").alias("ts"),
        *[F.coalesce(f, F.lit(0.0)).alias(f) for f in PRICE_FIELDS],
        F.coalesce("present", F.lit(False)).alias("present"))


def bar_profit(u: DataFrame) -> DataFrame:
    return u.select("snapshot_id", "symbol", "ts", "open", "close",
                    (F.col("close") - F.col("open")).alias("profit"))


def volume_series(u: DataFrame) -> DataFrame:
    return u.select("symbol", "ts", "snapshot_id", "volume")


BAR_COLUMNS = ["symbol", "day", "open", "high", "low", "close", "volume", "n"]


def part_bars(quotes: DataFrame, order: tuple[str, ...] = ("ts", "snapshot_id")) -> DataFrame:
    """One bar per symbol and UTC day from usable quotes whose missing numbers are null.

    Open and close are the first and last ones present by ``order``; ``open_at``
    and ``close_at`` keep their places, so that bars of parts of a day can be merged.
    """
    def when(field: str) -> Column:
        return F.when(F.col(field).isNotNull(), F.struct(*order))

    return quotes.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.min_by("open", when("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", when("close")).alias("close"), F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("n"), F.min(when("open")).alias("open_at"), F.max(when("close")).alias("close_at"))


def merged_bars(parts: DataFrame, *extra: Column) -> DataFrame:
    """Whole bars from the bars of a day's parts, with optional extra aggregates."""
    return parts.groupBy("symbol", "day").agg(
        F.min_by("open", "open_at").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "close_at").alias("close"), F.sum("volume").alias("volume"), F.sum("n").alias("n"), *extra)


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One bar per symbol and UTC day from usable quotes whose missing numbers are null."""
    return part_bars(quotes).select(*BAR_COLUMNS)
