"""Feed validation and parsing against Python's json module, line by line."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import random
import re
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_frame
from tickerlens.plans import feed as FP
from tickerlens.sources import feed as FD
from tickerlens.sources.tables import read_feed_lines

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")
FIELDS = ("open", "high", "low", "close", "volume")


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool):
        raise Bad("bad_number")
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    raise Bad("bad_number")


def _time(v):
    m = TIME.match(v) if isinstance(v, str) else None
    if not m:
        raise Bad("bad_timestamp")
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        raise Bad("bad_timestamp") from None


def judge(value: str):
    """(reason or None, list of (element, symbol, ts, 5 numbers))."""
    if value.strip() == "":
        return "blank", []
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", []
    if not isinstance(doc, list):
        return "not_array", []
    if any(not isinstance(e, dict) for e in doc):
        return "null_element", []
    quoted = [(i, e) for i, e in enumerate(doc) if e.get("symbol") is not None]
    if any(not isinstance(e.get("priceData"), dict) for _, e in quoted):
        return "missing_price_data", []
    out = []
    try:
        nums = [[_number(e["priceData"].get(f)) for f in FIELDS] for _, e in quoted]
    except Bad as b:
        return str(b), []
    try:
        times = [_time(e.get("timestamp")) for _, e in quoted]
    except Bad as b:
        return str(b), []
    for (i, e), t, n in zip(quoted, times, nums):
        out.append((i, e["symbol"], t, *n))
    return None, out


def brute(lines: pd.DataFrame):
    rejects, quotes = [], []
    for r in lines.itertuples(index=False):
        reason, qs = judge(r.value)
        if reason:
            rejects.append((r.line_id, r.file_name, r.line_no, reason, r.value))
        for q in qs:
            quotes.append((r.line_id, *q))
    rej = pd.DataFrame(rejects, columns=["line_id", "file_name", "line_no", "reason", "value"])
    par = pd.DataFrame(quotes, columns=["line_id", "element", "symbol", "ts", *FIELDS])
    last = par.sort_values("element").groupby(["line_id", "symbol"], sort=False).tail(1)
    return rej, par, last


# Made-up feed lines for the test, covering every rejection reason and the
# accepted oddities (strings as numbers, nulls, repeats, unknown keys).
BUILT_LINES = [
    '[{"symbol":"AB","timestamp":"2026-03-02 09:30:00","priceData":{"open":1,"high":2,"low":0.5,"close":1.5,"volume":100}}]',
    '[{"symbol":"AB","timestamp":"2026-03-02 09:30:01","priceData":{"open":"1.25","close":null}}, '
    '{"symbol":"AB","timestamp":"2026-03-02 09:29:00","priceData":{"open":2,"close":3,"extra":1},"x":true}]',
    "[]",
    "   ",
    "",
    '[{"symbol":"AB"',
    '{"symbol":"AB","timestamp":"2026-03-02 09:30:00","priceData":{}}',
    '[null]',
    '[{"symbol":"AB","timestamp":"2026-03-02 09:30:00"}]',
    '[{"symbol":"AB","timestamp":"2026-03-02 09:30:00","priceData":{"open":"n/a"}}]',
    '[{"symbol":"AB","timestamp":"2026-03-32 09:30:00","priceData":{"open":1}}]',
    '[{"symbol":null,"priceData":null},{"symbol":"ab ","timestamp":"2026-03-02 16:00:00","priceData":{"volume":"2.5e1"}}]',
]


@pytest.fixture(scope="module")
def built_lines(spark):
    rows = [(i + 1, "incoming/2026-03-02/quotes_test.json", i + 1, dt.datetime(2026, 3, 2, 10), v)
            for i, v in enumerate(BUILT_LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, file_time timestamp, value string")


def _check(lines_df):
    validated = FD.validate_lines(lines_df)
    rej, par, last = brute(lines_df.toPandas())
    got_rej = spark_frame(FD.rejects(validated).select("line_id", "file_name", "line_no", "reason", "value"))
    assert_same_rows(got_rej, rej)
    cols = ["line_id", "element", "symbol", "ts", *FIELDS]
    assert_same_rows(spark_frame(FD.parsed_quotes(validated).select(*cols)), par[cols])
    assert_same_rows(spark_frame(FD.parsed_quotes(validated, last_only=True).select(*cols)), last[cols])


def test_built_lines(built_lines):
    _check(built_lines)
    reasons = {r.reason for r in FD.rejects(FD.validate_lines(built_lines)).collect()}
    assert reasons == set(FD.REASONS)


def test_odd_feed(spark, odd_dir):
    _check(read_feed_lines(spark, odd_dir))


def test_reject_summary_counts(spark, odd_dir):
    summary = spark_frame(FP.reject_summary(spark, odd_dir))
    rej = spark_frame(FP.feed_rejects(spark, odd_dir))
    lines = read_feed_lines(spark, odd_dir).toPandas()
    expect = rej.groupby(["file_name", "reason"]).size().rename("lines").reset_index()
    expect["total_lines"] = expect.file_name.map(lines.groupby("file_name").size())
    assert_same_rows(summary[["file_name", "reason", "lines", "total_lines"]], expect)


def _array(*quotes):
    return json.dumps(list(quotes))


def _valid(**changes):
    return {"symbol": "AA", "timestamp": "2026-03-02 09:30:59", "priceData": {"close": 2}} | changes


def test_lines_with_more_than_one_value(spark):
    # Lines made up for the test: text after a value, repeated keys, second 60.
    one = _array(_valid())
    values = [one + one, one + " ]", '{"a": 1} junk', one + "  ", one[:-1] + ",]", '{"a": 1}', "[]", "[] []", "",
              '[{"symbol": "XX", "symbol": "AA", "timestamp": "2026-03-02 09:30:00", "priceData": {"close": 1, "close": 3}}]',
              _array(_valid(timestamp="2026-03-02 09:30:60")), _array(_valid(timestamp="2026-02-30 09:30:00"))]
    lines = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(values)], "line_id long, file_name string, line_no int, value string")
    found = {r.line_id: r for r in FD.validate_lines(lines).collect()}
    for i, value in enumerate(values):
        reason, quotes = judge(value)
        assert found[i].reason == reason, value
        assert [(q.symbol, q.close) for q in found[i].quotes or []] == [(q[1], q[6]) for q in quotes]


def test_file_names_and_last_newline(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "c+d%.json").write_text("one\n\n two\n\n")
    (tmp_path / "plain.json").write_text("x")
    found = sorted((r.file_name, r.line_no, r.value) for r in FD.scan_feed(spark, str(tmp_path)).collect())
    assert found == [("a b/c+d%.json", 1, "one"), ("a b/c+d%.json", 2, ""), ("a b/c+d%.json", 3, " two"), ("a b/c+d%.json", 4, ""), ("plain.json", 1, "x")]


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.json").write_text("[]\n")
    scanned = FD.scan_feed(spark, str(tmp_path))
    assert scanned.count() == 300
    assert scanned.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1


def test_packed_files_are_unpacked(spark, tmp_path):
    (tmp_path / "empty.json").touch()
    (tmp_path / "plain.json").write_text("[]\n\n[1]")
    with gzip.open(tmp_path / "packed.json.gz", "wt") as f:
        f.write("[]\n\n[2]\n")
    rows = FD.scan_feed(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.value) for r in rows] == [
        (name, i, v) for name, last in (("packed.json.gz", "[2]"), ("plain.json", "[1]")) for i, v in enumerate(("[]", "", last), 1)]


def test_last_quotes_of_a_very_long_line(spark):
    """The work grows with the line's length; sorting it anew for every quote would take minutes here."""
    made_up = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(29_999)), lambda i: F.struct(
        F.concat(F.lit("S"), (i * 7919 % 15_000).cast("string")).alias("symbol"), i.alias("element"))).alias("quotes"))
    began = time.monotonic()
    last = made_up.select(F.explode(FD.last_per_symbol(F.col("quotes"))).alias("q")).select("q.*").collect()
    assert time.monotonic() - began < 60
    assert len(last) == 15_000 and {r.element for r in last} == set(range(15_000, 30_000))


def test_fields_are_taken_in_one_pass(spark):
    """One look at a line counts its values, and one takes all fields of all its quotes."""
    lines = spark.range(1).select(F.col("id").alias("line_id"), F.col("id").cast("string").alias("value"))
    plan = FD.validate_lines(lines)._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_variant_get(") == 2


def test_large_files_are_read_in_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FD, "WHOLE_FILE_BYTES", 5_000)
    draw = random.Random(2)
    texts = {f"file {i}.json": [draw.choice(["", "[]", "é" * draw.randrange(60), " x\r", "word " * draw.randrange(9)]) for _ in range(n)]
             for i, n in enumerate((3, 4000, 900, 1))}
    (tmp_path / "feed" / "day").mkdir(parents=True)
    for i, (name, lines) in enumerate(texts.items()):
        (tmp_path / "feed" / "day" / name).write_bytes(("\n".join(lines) + "\n" * (i % 2)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        scan = FD.scan_feed(spark, str(tmp_path / "feed"))
        found = scan.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {}
    for i, (name, lines) in enumerate(texts.items()):
        open_end = i % 2 == 0 and lines[-1] == ""  # then the newline before it closes the file's last line
        want |= {(f"day/{name}", n): line for n, line in enumerate(lines[:-1] if open_end else lines, 1)}
    assert {(r.file_name, r.line_no): r.value for r in found} == want and len(found) == len(want)
    assert len({r.line_id for r in found}) == len(want)
    assert len({r.task for r in found if r.file_name == "day/file 1.json"}) > 5


def test_large_tables_are_parsed_without_a_shuffle(spark, tmp_path):
    lines = spark.range(800).select(F.col("id").alias("line_id"), F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
                                    F.current_timestamp().alias("file_time"), F.lit("[]").alias("value"))
    lines.repartition(40).write.parquet(str(tmp_path / "feed_lines.parquet"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(64 << 20))  # so that these small files count as large ones
    try:
        assert "Exchange" not in FP.feed_parse(spark, str(tmp_path))._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_last_quotes_sort_a_line_once(spark):
    made_up = spark.createDataFrame([(None,), ([],), ([("B", 0), ("A", 1), ("B", 2)],)], "quotes array<struct<symbol: string, element: int>>")
    last = made_up.select(FD.last_per_symbol(F.col("quotes")).alias("last"))
    assert [r.last and [tuple(q) for q in r.last] for r in last.collect()] == [None, [], [("A", 1), ("B", 2)]]
    assert last._jdf.queryExecution().analyzed().toString().count("sort_array(") == 1
