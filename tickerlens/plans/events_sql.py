"""Reference SQL (DuckDB dialect) for the stand-in bars of ``plans.events``.

Over a view named ``events``; the tests compare it with the Spark analysis.
"""

from __future__ import annotations

# One bar per (stand-in symbol, hour since 2024-01-01 UTC), the hour written as that many minutes.
EVENT_BARS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL),
     k AS (SELECT CASE event_type WHEN 'click' THEN 'MSFT' WHEN 'view' THEN 'GOOGL'
                  WHEN 'purchase' THEN 'ADBE' WHEN 'signup' THEN 'FB' ELSE 'OTHER' END AS symbol,
                  CAST(floor((epoch_us(ts) - 1704067200000000) / 3600000000.0) AS BIGINT) AS h,
                  event_id, ts, value,
                  coalesce(TRY_CAST(json_extract_string(props, '$.k') AS BIGINT), 0) AS k
           FROM e),
     r AS (SELECT *, row_number() OVER (PARTITION BY symbol, h ORDER BY event_id, ts, value) AS rf,
                     row_number() OVER (PARTITION BY symbol, h ORDER BY event_id DESC, ts DESC, value DESC) AS rl
           FROM k)
SELECT symbol, make_timestamp(1704067200000000 + h * 60000000) AS ts, CAST(h AS VARCHAR) AS snapshot_id,
       max(CASE WHEN rf = 1 THEN value END) AS open, max(value) AS high, min(value) AS low,
       max(CASE WHEN rl = 1 THEN value END) AS close, CAST(sum(k) AS DOUBLE) AS volume, true AS present
FROM r GROUP BY symbol, h
"""
