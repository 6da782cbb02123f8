"""tickerlens: stock-quote analytics on Spark DataFrames and Structured Streaming.

The library ingests JSON quote feeds and landed quote tables and computes
moving averages, window profit rankings, volume rankings and the relative
strength index (RSI) for any number of symbols, on tables and on streams.

Layout:

* ``sources``    -- readers for the quote tables, the raw feed and the events table
* ``functions``  -- column expressions (time bucketing, report number formatting)
* ``operators``  -- DataFrame -> DataFrame building blocks (quotes, windows, RSI)
* ``reports``    -- report text lines and per-period report files
* ``streaming``  -- Structured Streaming jobs over a feed directory
* ``plans``      -- named analyses that read a data folder and return a DataFrame
"""

__all__ = ["session"]
