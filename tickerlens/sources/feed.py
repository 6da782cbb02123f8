"""The raw quote feed: text files whose lines are JSON arrays of quotes.

A quote object is ``{"symbol", "timestamp": "yyyy-MM-dd HH:mm:ss" (UTC),
"priceData": {"open", "high", "low", "close", "volume"}}``.  Numbers may be
JSON numbers or numeric strings; a missing or null number reads as 0.0;
unknown properties are ignored.

Each line is judged as a whole.  A rejected line gets the first reason that
applies, in this order:

``blank``              empty or only white space
``malformed_json``     not valid JSON
``not_array``          valid JSON, but not an array
``null_element``       an element is null or not an object
``missing_price_data`` an element with a symbol has no priceData object
``bad_number``         such an element has a price or volume text that is not a number
``bad_timestamp``      such an element's timestamp is absent or not a real date-time

Parsing uses Spark's JSON variant type with a fixed quote layout: no schema is
ever inferred, and all of it runs inside the JVM.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.time import parse_feed_time
from tickerlens.session import list_in_few_tasks, set_results

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
REASONS = ("blank", "malformed_json", "not_array", "null_element",
           "missing_price_data", "bad_number", "bad_timestamp")
# A number written as text must look like a decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

LINE_COLUMNS = ["line_id", "file_name", "line_no", "file_time", "value"]
QUOTE_COLUMNS = ["symbol", "element", "ts", *PRICE_FIELDS]


# -- reading a feed directory ------------------------------------------------

def _dir_uri(path: str) -> str:
    if "://" in path or path.startswith("file:"):
        return path.rstrip("/")
    return Path(os.path.abspath(path)).as_uri().rstrip("/")


#: Files above this size are read in splits, by several tasks.
WHOLE_FILE_BYTES = 64 << 20
#: Names of files that are unpacked as they are read.
PACKED_NAME = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"
#: A stream takes the files that have arrived in batches of about this size, unless told a number of files.
BATCH_BYTES = 1 << 30


def list_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The files that now lie below ``feed_dir``, listed once for several calls of ``scan_feed``."""
    list_in_few_tasks(spark)
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(feed_dir)


def scan_feed(spark: SparkSession, feed_dir: str, stream: bool = False, max_files_per_trigger: int | None = None,
              day: date | None = None, files: DataFrame | None = None) -> DataFrame:
    """Every line of every file below ``feed_dir``: line_id, file_name, line_no, file_time, value.

    Lines end with newlines; one at a file's end closes its last line, and empty
    lines are kept.  ``file_name`` is relative to ``feed_dir``; ``file_time`` is the
    file's modification time.  ``line_id`` is a hash of file name and line number,
    unique per line.  Small files are read whole, large and packed ones as lines.  With
    ``stream`` the directory is watched and new files, each a delivery of a few
    seconds of snapshots, are picked up whole as they arrive, oldest first.
    With ``day``, only the files that arrived on that UTC date are read; ``files``, from
    ``list_feed``, then saves listing the whole folder again.
    """
    list_in_few_tasks(spark)

    def below(reader):
        reader = reader.option("recursiveFileLookup", "true")
        if day is None:
            return reader
        # Both bounds are exclusive, and file times have whole milliseconds.
        return reader.option("modifiedAfter", f"{day - timedelta(days=1)}T23:59:59.999").option(
            "modifiedBefore", f"{day + timedelta(days=1)}T00:00:00").option("timeZone", "UTC")

    if stream:
        # Feed files keep their delivery time as modification time, which can be
        # weeks old; age alone never hides a file from the stream.
        reader = below(spark.readStream).format("text").option("wholetext", "true").option("maxFileAge", "36500d")
        limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
        reader = reader.option(limit[0], str(limit[1]))
        return _whole_files(reader.load(feed_dir), feed_dir)
    # Taken as bytes, a small file is read several times as fast as by the text reader.
    raw = below(spark.read).format("binaryFile").load(feed_dir) if files is None else files
    if files is not None and day is not None:  # applied to the listing, before any file is opened
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        arrived = F.col("_metadata.file_modification_time")
        raw = raw.where((arrived >= F.lit(start)) & (arrived < F.lit(start + timedelta(days=1))))
    by_line = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | F.col("_metadata.file_name").rlike(PACKED_NAME)
    whole = raw.where(~by_line & (F.col("length") > 0) & (F.col("length") <= WHOLE_FILE_BYTES))
    small = _whole_files(whole.withColumn("value", F.col("content").cast("string")), feed_dir)
    if raw.where(by_line).select("path").isEmpty():  # known from the folder's listing, which need not be made again
        return small
    return small.unionByName(_split_files(below(spark.read).format("text").option("lineSep", "\n").load(feed_dir).where(by_line), feed_dir))


def _file_name(feed_dir: str) -> Column:
    base = unquote(_dir_uri(feed_dir))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.regexp_replace(path, r"^file:/+", "/"), "^" + _regex_quote(
        base.replace("file://", "").replace("file:", "")) + "/", "")


def _numbered(lines: DataFrame, pos: Column) -> DataFrame:
    return lines.select(F.xxhash64("file_name", pos.cast("int")).alias("line_id"), "file_name", (pos + 1).cast("int").alias("line_no"), "file_time", "value")


def _whole_files(raw: DataFrame, feed_dir: str) -> DataFrame:
    named = raw.select(_file_name(feed_dir).alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"), F.col("value").alias("text"))
    return _numbered(named.select("file_name", "file_time", F.posexplode(F.split(F.regexp_replace("text", r"\n\z", ""), "\n", -1)).alias("pos", "value")),
                     F.col("pos"))


def _split_files(raw: DataFrame, feed_dir: str) -> DataFrame:
    """Lines read in splits, numbered by the line counts of a file's earlier splits.

    A task's rows have rising row ids, and each split is read in order by one
    task, so a line's place in its split is its distance to the split's first row.
    """
    rows = raw.select(_file_name(feed_dir).alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"),
                      F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"), "value")
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row per split of a large file: less than a millionth of the feed.
    return _numbered(rows.join(F.broadcast(splits), ["file_name", "split"]), F.col("row") + F.col("shift"))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


# -- validation and parsing ---------------------------------------------------

def _quote_layout() -> str:
    prices = ", ".join(f"{f}: string" for f in PRICE_FIELDS)
    return f"array<struct<symbol: string, timestamp: string, priceData: struct<{prices}>>>"


def _judged(e: Column, i: Column, missing: float | None) -> Column:
    """An element's typed values, and the place in REASONS of the first thing wrong with it (NULL if nothing is)."""
    price = e["priceData"]
    ts = parse_feed_time(e["timestamp"])
    bad_number = reduce(lambda a, b: a | b, [price[f].isNotNull() & ~price[f].rlike(DECIMAL_PATTERN) for f in PRICE_FIELDS])
    place = {reason: F.lit(k) for k, reason in enumerate(REASONS, 1)}
    fault = (F.when(e.isNull(), place["null_element"])
             .when(e["symbol"].isNull(), F.lit(None))
             .when(price.isNull(), place["missing_price_data"])
             .when(bad_number, place["bad_number"])
             .when(ts.isNull(), place["bad_timestamp"]))
    return F.struct(
        e["symbol"].alias("symbol"), i.cast("int").alias("element"), ts.alias("ts"),
        *[F.coalesce(price[f].try_cast("double"), F.lit(missing)).alias(f) for f in PRICE_FIELDS], fault.alias("fault"))


def validate_lines(lines: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``quotes`` (typed elements with a symbol).

    A missing or null number reads as ``missing``.
    """
    set_results(lines.sparkSession)
    # The parser ignores text after a complete value.  With the line as the first of
    # two elements, such text is seen: there are then fewer or more than two.
    step1 = lines.withColumn("_both", F.try_parse_json(F.concat(F.lit("["), "value", F.lit(',"#end#"]'))))
    # Only the number of elements counts here; as booleans they are not copied.
    whole = F.size(F.try_variant_get("_both", "$", "array<boolean>")) == 2
    # All fields are taken in one pass.  An element that is not a JSON object reads as null.
    step2 = step1.withColumn("_whole", F.coalesce(whole, F.lit(False))).withColumn(
        "_arr", F.try_variant_get("_both", "$[0]", _quote_layout()))
    step3 = step2.withColumn("_el", F.transform("_arr", lambda e, i: _judged(e, i, missing)))
    fault = F.array_min(F.col("_el")["fault"])
    reason = (
        F.when(F.col("value").rlike(r"^\s*$"), F.lit("blank"))
        .when(~F.col("_whole"), F.lit("malformed_json"))
        .when(F.col("_arr").isNull(), F.lit("not_array"))
        .when(fault.isNotNull(), F.element_at(F.array(*map(F.lit, REASONS)), fault)))
    quotes = F.transform(F.filter("_el", lambda x: x["symbol"].isNotNull()), lambda x: F.struct(*[x[c].alias(c) for c in QUOTE_COLUMNS]))
    out = step3.withColumn("reason", reason)
    out = out.withColumn("quotes", F.when(F.col("reason").isNull(), quotes))
    return out.drop("_both", "_whole", "_arr", "_el")


def last_per_symbol(quotes: Column) -> Column:
    """Within one line, keep the last element of each symbol (exact match).

    Sorting the line's quotes by (symbol, element) puts each symbol's
    elements side by side; an element is kept when the next one has another
    symbol.  The sorted array is the only element of an outer one, as each
    mention of the sorting itself would sort the quotes again.
    """
    def last(s: Column) -> Column:
        return F.filter(s, lambda q, i: ~q["symbol"].eqNullSafe(F.get(s, i + 1)["symbol"]))

    return F.get(F.transform(F.array(F.sort_array(quotes)), last), F.lit(0))


def rejects(validated: DataFrame) -> DataFrame:
    """The rejected lines with their reason.

    Written as an explode of a one-element array for rejected lines (empty
    otherwise) rather than a filter: a filter on ``reason`` would be pushed
    into the scan and parse every line's JSON a second time there.
    """
    rejected = F.when(F.col("reason").isNotNull(), F.array(F.struct("reason", "value"))).otherwise(
        F.array().cast("array<struct<reason:string,value:string>>"))
    ex = validated.select("line_id", "file_name", "line_no", F.explode(rejected).alias("r"))
    return ex.select("line_id", "file_name", "line_no", F.col("r.reason").alias("reason"),
                     F.col("r.value").alias("value"))


def parsed_quotes(validated: DataFrame, last_only: bool = False,
                  line_cols: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per quote element of the accepted lines (optionally last per symbol).

    Rejected lines carry no quotes, and exploding a null gives no rows, so no
    filter on ``reason`` is needed.  A filter would be pushed into the scan
    and make every line's JSON be parsed twice.
    """
    q = last_per_symbol(F.col("quotes")) if last_only else F.col("quotes")
    ex = validated.select(*line_cols, F.explode(q).alias("q"))
    return ex.select(*line_cols, F.col("q.element").alias("element"), F.col("q.symbol").alias("symbol"),
                     F.col("q.ts").alias("ts"), *[F.col(f"q.{f}").alias(f) for f in PRICE_FIELDS])


def reject_summary(validated: DataFrame) -> DataFrame:
    """Per file and reason: rejected lines, with the file's total line count.

    One aggregation counts lines per (file, reason or accepted); the file
    totals are then summed over those few rows per file, so no file's lines
    are ever gathered in one place.
    """
    per_reason = validated.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.max("file_time").alias("file_time"))
    per_file = Window.partitionBy("file_name")
    with_total = per_reason.select(
        "file_name", F.max("file_time").over(per_file).alias("file_time"), "reason", "lines",
        F.sum("lines").over(per_file).alias("total_lines"))
    return with_total.where(F.col("reason").isNotNull())


def preview(lines: DataFrame, k: int = 10, show: bool = True) -> DataFrame:
    """The first k lines in arrival order (file_time, file_name, line_no), printed."""
    first = lines.orderBy("file_time", "file_name", "line_no").limit(k).select("line_id", "value")
    if show:
        first.show(k, truncate=120)
    return first
