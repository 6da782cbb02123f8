"""The nightly bar job on a made-up feed: late files, a file delivered twice, rejected lines, dates run again."""

from __future__ import annotations

import datetime as dt
import json
import os

from tickerlens.operators.quotes import BAR_COLUMNS, part_bars
from tickerlens.reports.jobs import FEED_ORDER, feed_quotes
from tickerlens.reports.nightly import read_bars, update_daily_bars
from tickerlens.sources import feed as FD


def _deliver(folder, name: str, arrived: str, *lines: str) -> None:
    path = folder / name
    path.write_text("".join(line + "\n" for line in lines))
    at = dt.datetime.fromisoformat(arrived + "+00:00").timestamp()
    os.utime(path, (at, at))


def _line(*quotes: tuple) -> str:
    return json.dumps([{"symbol": s, "timestamp": t, "priceData": dict(zip(FD.PRICE_FIELDS, prices))} for s, t, *prices in quotes])


def test_nightly_bars(spark, tmp_path):
    feed, table = tmp_path / "feed", str(tmp_path / "table")
    feed.mkdir()
    first = _line(("A", "2026-03-02 10:00:00", 1.0, 3.0, 0.5, 2.0, 10), ("B", "2026-03-02 10:00:00", None, None, None, None, None))
    _deliver(feed, "a.json", "2026-03-02T00:00:00", first, "not json")
    _deliver(feed, "b.json", "2026-03-02T23:59:59.999", _line(("A", "2026-03-02 10:00:00", 5.0, 6.0, 4.0, 7.0, 1)))
    _deliver(feed, "c.json", "2026-03-03T00:00:00", _line(("A", "2026-03-03 09:30:00", 8.0, 9.0, 7.0, 8.5, 2)), first)
    _deliver(feed, "d.json", "2026-03-04T12:00:00", _line(("A", "2026-03-02 09:00:00", None, 99.0, 0.1, 50.0, 4)))
    _deliver(feed, "e.json", "2026-03-05T12:00:00", "[]")
    days = [dt.date(2026, 3, d) for d in (2, 3, 4, 5)]
    touched = [update_daily_bars(spark, str(feed), day, table) for day in days]
    assert touched == [[days[0]], days[:2], [days[0]], []]
    bars = {(r.symbol, r.day): tuple(r)[2:] for r in read_bars(spark, table).collect()}
    assert bars == {
        ("A", days[0]): (1.0, 99.0, 0.1, 2.0, 25.0, 4, days[0], days[2]),
        ("A", days[1]): (8.0, 9.0, 7.0, 8.5, 2.0, 1, days[1], days[1]),
        ("B", days[0]): (None, None, None, None, 0.0, 2, days[0], days[1])}
    assert spark.read.parquet(f"{table}/rejected/2026-03-02/rejects").count() == 1
    for again in (days[2], days[0]):
        update_daily_bars(spark, str(feed), again, table)
        assert {(r.symbol, r.day): tuple(r)[2:] for r in read_bars(spark, table).collect()} == bars
    listed, caught_up = FD.list_feed(spark, str(feed)), str(tmp_path / "caught_up")
    assert [update_daily_bars(spark, str(feed), day, caught_up, listed) for day in days] == touched
    assert {(r.symbol, r.day): tuple(r)[2:] for r in read_bars(spark, caught_up).collect()} == bars
    whole = part_bars(feed_quotes(FD.validate_lines(FD.scan_feed(spark, str(feed)), missing=None)), tuple(FEED_ORDER))
    assert sorted(whole.select(*BAR_COLUMNS).collect()) == sorted(read_bars(spark, table).select(*BAR_COLUMNS).collect())
