"""Reference SQL (DuckDB dialect) for the quote analyses in ``plans.quotes``.

Each constant states, in plain SQL over the landed tables (registered as
views named ``quotes`` and ``watchlists``), what the Spark analysis of the
same name returns.  The tests run both and compare them row for row; the
SQL is a specification, not an execution path.

Windows are computed on epoch microseconds so that the SQL and Spark agree
on window bounds in UTC whatever the session time zone.
"""

from __future__ import annotations

# Each landed quote once, with a time and five plain doubles (null -> 0.0).
TYPED_BARS_SQL = """
SELECT DISTINCT snapshot_id, position, symbol, "timestamp" AS ts,
       coalesce(price_data.open, 0.0) AS open, coalesce(price_data.high, 0.0) AS high,
       coalesce(price_data.low, 0.0) AS low, coalesce(price_data.close, 0.0) AS close,
       coalesce(price_data.volume, 0.0) AS volume, received_at
FROM quotes
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price_data IS NOT NULL
"""

# The usable quotes: per (snapshot_id, symbol) the typed bar of highest position.
LAST_QUOTE_SQL = f"""
SELECT snapshot_id, position, symbol, ts, open, high, low, close, volume, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, symbol ORDER BY position DESC) AS rn
      FROM ({TYPED_BARS_SQL}) b) r
WHERE rn = 1
"""

QUOTE_DEDUP_SQL = "SELECT DISTINCT * FROM quotes"

WATCHLIST_QUOTES_SQL = f"""
SELECT u.* FROM ({LAST_QUOTE_SQL}) u
WHERE u.symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'core' AND symbol IS NOT NULL)
"""

BAR_PROFIT_SQL = f"""
SELECT snapshot_id, symbol, ts, open, close, close - open AS profit FROM ({LAST_QUOTE_SQL}) u
"""

VOLUME_SERIES_SQL = f"SELECT symbol, ts, snapshot_id, volume FROM ({LAST_QUOTE_SQL}) u"


def sliding_window_sql(length_s: int, slide_s: int) -> str:
    """Every usable quote once per window of ``length_s`` seconds starting each ``slide_s``."""
    per = length_s // slide_s
    return f"""
SELECT u.*, make_timestamp(((epoch_us(ts) // {slide_s * 1_000_000}) - k) * {slide_s * 1_000_000}) AS window_start,
       make_timestamp(((epoch_us(ts) // {slide_s * 1_000_000}) - k) * {slide_s * 1_000_000}
                      + {length_s * 1_000_000}) AS window_end
FROM ({LAST_QUOTE_SQL}) u CROSS JOIN range(0, {per}) AS s(k)
"""


def window_profit_sql(length_s: int = 600, slide_s: int = 300) -> str:
    return f"""
SELECT window_start, window_end, symbol, avg(open) AS avg_open, avg(close) AS avg_close,
       avg(close) - avg(open) AS profit, count(*) AS n
FROM ({sliding_window_sql(length_s, slide_s)}) w
GROUP BY window_start, window_end, symbol
"""


def window_volume_sql(length_s: int = 600) -> str:
    return f"""
SELECT window_start, window_end, symbol, sum(volume) AS volume, count(*) AS n
FROM ({sliding_window_sql(length_s, length_s)}) w
GROUP BY window_start, window_end, symbol
"""


MOVING_AVERAGES_SQL = f"""
SELECT window_start, window_end, symbol, avg_open, avg_close, n FROM ({window_profit_sql()}) p
"""

WINDOW_PROFIT_SQL = window_profit_sql()

WINDOW_VOLUME_SQL = window_volume_sql()

PROFIT_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_start
        ORDER BY round(profit, 6) DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM ({WINDOW_PROFIT_SQL}) p
"""

VOLUME_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_start
        ORDER BY volume DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM ({WINDOW_VOLUME_SQL}) v
"""

TOP_PROFIT_SYMBOLS_SQL = f"SELECT * FROM ({PROFIT_RANKING_SQL}) r WHERE rank <= 10"

TOP_VOLUME_SYMBOLS_SQL = f"SELECT * FROM ({VOLUME_RANKING_SQL}) r WHERE rank <= 10"

# One hour windows sliding by 15 minutes.
MOVING_AVERAGES_CUSTOM_SQL = window_profit_sql(3600, 900)

VOLUME_RANKING_HOURLY_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
          ORDER BY volume DESC NULLS LAST, symbol) AS INTEGER) AS rank
  FROM ({window_volume_sql(3600)}) v) r
WHERE rank <= 10
"""

PROFIT_LEADER_COUNTS_SQL = f"""
SELECT symbol, count(*) AS windows_led, min(window_start) AS first_led, max(window_start) AS last_led
FROM ({PROFIT_RANKING_SQL}) r WHERE rank = 1 GROUP BY symbol
"""

VOLUME_LEADER_COUNTS_SQL = f"""
SELECT symbol, count(*) AS windows_led, sum(volume) AS total_volume
FROM ({VOLUME_RANKING_SQL}) r WHERE rank = 1 GROUP BY symbol
"""

CORE_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM watchlists WHERE list_name = 'core' AND symbol IS NOT NULL"

# Every snapshot of U times every core symbol, zero placeholders where absent.
FILLED_SNAPSHOTS_SQL = f"""
WITH u AS ({LAST_QUOTE_SQL}),
     w AS ({CORE_SYMBOLS_SQL}),
     s AS (SELECT snapshot_id, max(ts) AS snap_ts FROM u GROUP BY snapshot_id)
SELECT s.snapshot_id, w.symbol, coalesce(u.ts, s.snap_ts) AS ts,
       coalesce(u.open, 0.0) AS open, coalesce(u.high, 0.0) AS high, coalesce(u.low, 0.0) AS low,
       coalesce(u.close, 0.0) AS close, coalesce(u.volume, 0.0) AS volume, u.snapshot_id IS NOT NULL AS present
FROM s CROSS JOIN w LEFT JOIN u ON u.snapshot_id = s.snapshot_id AND u.symbol = w.symbol
"""

COMBINED_RESULTS_SQL = f"""
SELECT m.list_name, p.window_start, p.window_end, p.symbol, p.avg_open, p.avg_close, p.profit, p.n
FROM ({WINDOW_PROFIT_SQL}) p
JOIN (SELECT DISTINCT list_name, symbol FROM watchlists
      WHERE list_name IN ('core', 'wide') AND symbol IS NOT NULL) m USING (symbol)
"""

WATCHLIST_PROFIT_RANKING_SQL = f"""
SELECT list_name, window_start, window_end, symbol, profit, n,
       CAST(row_number() OVER (PARTITION BY list_name, window_start
            ORDER BY round(profit, 6) DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM (SELECT m.list_name, p.* FROM ({WINDOW_PROFIT_SQL}) p
      JOIN (SELECT DISTINCT list_name, symbol FROM watchlists WHERE symbol IS NOT NULL) m USING (symbol)) x
"""


def _idle_grid_sql(windows_sql: str, slide_s: int, length_s: int) -> str:
    """Every window start from the earliest to the latest in ``windows_sql``, times every core symbol."""
    return f"""
WITH v AS (SELECT * FROM ({windows_sql}) x WHERE symbol IN ({CORE_SYMBOLS_SQL})),
     b AS (SELECT min(epoch_us(window_start)) AS lo, max(epoch_us(window_start)) AS hi FROM v),
     g AS (SELECT make_timestamp(unnest(range(lo, hi + 1, {slide_s * 1_000_000}))) AS window_start
           FROM b WHERE lo IS NOT NULL),
     grid AS (SELECT g.window_start, make_timestamp(epoch_us(g.window_start) + {length_s * 1_000_000}) AS window_end,
                     w.symbol FROM g CROSS JOIN ({CORE_SYMBOLS_SQL}) w)
"""


IDLE_VOLUME_WINDOWS_SQL = _idle_grid_sql(WINDOW_VOLUME_SQL, 600, 600) + """
SELECT grid.window_start, grid.window_end, grid.symbol, coalesce(v.volume, 0.0) AS volume,
       coalesce(v.n, 0) AS n
FROM grid LEFT JOIN v ON v.window_start = grid.window_start AND v.symbol = grid.symbol
"""

IDLE_PROFIT_WINDOWS_SQL = _idle_grid_sql(WINDOW_PROFIT_SQL, 300, 600) + """
SELECT grid.window_start, grid.window_end, grid.symbol, v.avg_open, v.avg_close, v.profit,
       coalesce(v.n, 0) AS n
FROM grid LEFT JOIN v ON v.window_start = grid.window_start AND v.symbol = grid.symbol
"""

# The ten symbols with the largest total volume; the Spark analysis sums exactly, so no error term.
APPROX_VOLUME_LEADERS_SQL = f"""
SELECT symbol, est_volume,
       CAST(row_number() OVER (ORDER BY est_volume DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM (SELECT symbol, sum(volume) AS est_volume FROM ({LAST_QUOTE_SQL}) u GROUP BY symbol) t
QUALIFY rank <= 10
"""

# Query name -> reference SQL, for the analyses above.
# The usable quotes with missing numbers left null, put together per symbol and UTC day.
DAILY_BARS_SQL = """
SELECT symbol, CAST(ts AS DATE) AS day,
       arg_min(open, place) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, place) FILTER (WHERE close IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume, count(*) AS n
FROM (SELECT symbol, "timestamp" AS ts, {'ts': "timestamp", 'id': snapshot_id} AS place, unnest(price_data)
      FROM quotes
      WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price_data IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot_id, symbol ORDER BY position DESC) = 1) q
GROUP BY ALL
"""

REFERENCE_SQL = {
    "daily_bars": DAILY_BARS_SQL,
    "quote_dedup": QUOTE_DEDUP_SQL,
    "typed_bars": TYPED_BARS_SQL,
    "last_quote": LAST_QUOTE_SQL,
    "watchlist_quotes": WATCHLIST_QUOTES_SQL,
    "bar_profit": BAR_PROFIT_SQL,
    "volume_series": VOLUME_SERIES_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "window_profit": WINDOW_PROFIT_SQL,
    "window_volume": WINDOW_VOLUME_SQL,
    "profit_ranking": PROFIT_RANKING_SQL,
    "volume_ranking": VOLUME_RANKING_SQL,
    "top_profit_symbols": TOP_PROFIT_SYMBOLS_SQL,
    "top_volume_symbols": TOP_VOLUME_SYMBOLS_SQL,
    "moving_averages_custom": MOVING_AVERAGES_CUSTOM_SQL,
    "volume_ranking_hourly": VOLUME_RANKING_HOURLY_SQL,
    "profit_leader_counts": PROFIT_LEADER_COUNTS_SQL,
    "volume_leader_counts": VOLUME_LEADER_COUNTS_SQL,
    "filled_snapshots": FILLED_SNAPSHOTS_SQL,
    "combined_results": COMBINED_RESULTS_SQL,
    "watchlist_profit_ranking": WATCHLIST_PROFIT_RANKING_SQL,
    "idle_volume_windows": IDLE_VOLUME_WINDOWS_SQL,
    "idle_profit_windows": IDLE_PROFIT_WINDOWS_SQL,
    "approx_volume_leaders": APPROX_VOLUME_LEADERS_SQL,
}
