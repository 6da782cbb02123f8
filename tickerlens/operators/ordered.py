"""Ordered per-key series that may be far larger than one task.

Running counts, previous values and Wilder smoothing need each key's rows in
order.  A ``Window.partitionBy(key)`` would put a whole key in one task, and
one symbol can hold a large share of all quotes.  Instead:

1. Range-partition on (key, order...) so a hot key is split across tasks
   and every task holds contiguous *segments* of keys; sort within tasks and
   checkpoint, which fixes the layout and cuts the lineage.
2. Summarise each (task, key) segment: row count and last value.  A small
   window over the summaries gives each segment its row offset and the
   value just before it.
3. Smoothing is an affine step ``G' = a*G + b`` per row, and affine steps
   compose associatively.  One pass over the segments that go on in a later
   task computes their composed steps; one pass over the summaries gives each
   segment its starting G.
4. A final pass applies everything row by row inside each task.

Only a task's last segment can go on in a later task, and only its first one
can come from an earlier task.  Summaries of just these have one row per task,
however many rows and keys there are, so they are broadcast and the rows stay
where step 1 put them.
Within a task the work is vectorised with numpy over Arrow batches, carrying
state between batches, so memory stays bounded by the batch size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens._shipping import ship_by_value
from tickerlens.session import checkpoint_dir

ship_by_value(__name__)

PART = "_part"
#: Stands for the task of a series' rows that came before the given ones.
BEFORE = -1
#: Averages are kept from fading below this, see ``rescaled``.
TINY = 1e-100


def rescaled(*values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep averages that fade together from reaching zero: where all are below TINY, one factor lifts the largest to it.

    While closes are equal, both averages shrink by the same factor and only their
    ratio matters; after any change, values this small no longer count.
    """
    top = np.maximum.reduce(values)
    scale = np.where((top > 0) & (top < TINY), TINY / np.where(top > 0, top, 1.0), 1.0)
    return tuple(v * scale for v in values)


def segmented_affine_scan(a: np.ndarray, gains: np.ndarray, losses: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Prefix composition of affine steps x -> a*x + b for gains and losses, restarting at ``start``.

    Returns (A, Bg, Bl) per row such that the average gain after row i equals
    ``A[i] * g0 + Bg[i]``, with g0 the average before the row's segment, and likewise for
    losses.  Uses a log-depth (Hillis-Steele) scan, so it stays vectorised.
    """
    A, G, L = (v.astype(np.float64, copy=True) for v in (a, gains, losses))
    f = start.astype(bool, copy=True)
    d = 1
    while d < len(A):
        own, done = A[d:], f[d:]
        steps = rescaled(*(np.where(done, now, own * before + add) for now, before, add in (
            (own, A[:-d], 0.0), (G[d:], G[:-d], G[d:]), (L[d:], L[:-d], L[d:]))))
        f[d:] = done | f[:-d]
        A[d:], G[d:], L[d:] = steps
        d *= 2
    return A, G, L


def smoothing_steps(n: np.ndarray, gain: np.ndarray, period: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row affine step of the running gain (or loss) average.

    Quote n = 1 starts at 0; below the period the changes are summed; at the
    period the sum is divided by it (so the seed holds period - 1 changes);
    after it, Wilder smoothing G = ((period - 1) * G + gain) / period.
    """
    p = np.asarray(period, dtype=np.float64)
    a = np.where(n < period, 1.0, np.where(n == period, 1.0 / p, (p - 1.0) / p))
    b = np.where(n < period, gain, gain / p)
    b = np.where(n <= 1, 0.0, b)
    a = np.where(n <= 1, 0.0, a)
    return a, b


class _Batch:
    """Segment bookkeeping for one sorted Arrow batch, continuing the previous one."""

    def __init__(self, pdf: pd.DataFrame, keys: list[str], value: str, carry: dict | None):
        m = len(pdf)
        cols = [PART, *keys]
        change = np.zeros(m, dtype=bool)
        if m:
            change[0] = True
        for c in cols:
            s = pdf[c]
            change[1:] |= (s.values[1:] != s.values[:-1])
        self.cont = bool(m and carry is not None and all(
            pdf[c].iloc[0] == carry["seg"][i] for i, c in enumerate(cols)))
        self.start = change.copy()
        group = np.cumsum(change) - 1
        first_idx = np.flatnonzero(change)
        pos = np.arange(m) - first_idx[group]
        k = pos + 1
        prev_vals = np.empty(m, dtype=np.float64)
        v = pdf[value].to_numpy(dtype=np.float64)
        prev_vals[1:] = v[:-1]
        seg_prev = pdf["_prev"].to_numpy(dtype=np.float64)
        prev_vals[first_idx] = seg_prev[first_idx]
        if self.cont:
            in_first = group == 0
            k = np.where(in_first, k + carry["k"], k)
            prev_vals[0] = carry["last"]
        self.group = group
        self.k = k
        self.n = pdf["_offset"].to_numpy(dtype=np.int64) + k
        self.value = v
        self.change = np.where(self.n <= 1, np.nan, v - prev_vals)
        chg = np.nan_to_num(self.change, nan=0.0)
        self.gain = np.maximum(chg, 0.0)
        self.loss = np.maximum(-chg, 0.0)
        self.seg_key = [pdf[c].iloc[-1] for c in cols] if m else None

    def steps(self, period: int) -> tuple[np.ndarray, ...]:
        """Each row's smoothing step composed with those before it in its segment."""
        a, gains = smoothing_steps(self.n, self.gain, period)
        _, losses = smoothing_steps(self.n, self.loss, period)
        return segmented_affine_scan(a, gains, losses, self.start)

    def next_carry(self) -> dict:
        return {"seg": self.seg_key, "k": int(self.k[-1]), "last": float(self.value[-1])}


def _step_columns(period: int) -> list[str]:
    return [f"_keep{period}", f"_gain{period}", f"_loss{period}"]


def _join_segments(rows: DataFrame, info: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    side = info.alias("_seg")
    left = rows.alias("_row")
    cond = reduce(lambda x, y: x & y,
                  [F.col(f"_row.{c}").eqNullSafe(F.col(f"_seg.{c}")) for c in [PART, *keys]])
    extra = [F.col(f"_seg.{c}") for c in info.columns if c not in (PART, *keys)]
    return left.join(side, cond, how).select(*[F.col(f"_row.{c}") for c in rows.columns], *extra)


def ordered_series(df: DataFrame, keys: list[str], order: list[str], value: str,
                   period: int | tuple[int, ...] | None = None, num_partitions: int | None = None,
                   state: DataFrame | None = None) -> DataFrame:
    """Add n, change, gain, loss (and with ``period`` avg_gain, avg_loss) per key.

    Rows of each key are ordered by ``order`` (which must be unique within a
    key); ``n`` is the 1-based place, ``change`` the difference to the
    previous value (null for n = 1), ``gain``/``loss`` its positive and
    negative parts (0 for n = 1).  All input columns are kept.  With a tuple
    of periods each row comes once per period, named in a column ``period``.

    ``state`` continues series of one period that began earlier: one row per key
    with the columns of its last row, ``value``, n, avg_gain and avg_loss.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    periods = (period,) if isinstance(period, int) else period or ()
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    ranged = (df.repartitionByRange(nparts, *sort_cols).withColumn(PART, F.spark_partition_id())
              .sortWithinPartitions(PART, *sort_cols))
    ranged = ranged.checkpoint(eager=True)

    seg = ranged.groupBy(PART, *keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by(F.col(value).cast("double"), F.struct(*order)).alias("_last"))
    if state is not None:  # what came earlier is a segment before all others
        seg = seg.unionByName(state.select(F.lit(BEFORE).alias(PART), *keys, F.col("n").alias("_cnt"), F.col(value).alias("_last")))
    wk = Window.partitionBy(*keys).orderBy(PART)
    info = seg.select(
        PART, *keys,
        F.coalesce(F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("_offset"),
        F.lag("_last").over(wk).alias("_prev"), F.lead(PART).over(wk).isNotNull().alias("_goes_on"))
    info = info.where((F.col("_offset") > 0) | F.col("_goes_on")).checkpoint(eager=True)

    if periods:
        open_ended = info.where(F.col("_goes_on") & (F.col(PART) != BEFORE))
        steps = _segment_steps(_join_segments(ranged, F.broadcast(open_ended), keys).sortWithinPartitions(PART, *sort_cols),
                               keys, value, periods)
        if state is not None:
            before = zip(_step_columns(period), (F.lit(0.0), F.col("avg_gain"), F.col("avg_loss")))
            steps = steps.unionByName(state.select(F.lit(BEFORE).alias(PART), *keys, *[v.alias(c) for c, v in before]))
        info = _segment_starts(_join_segments(info, steps, keys, "left"), keys, periods).checkpoint(eager=True)

    continued = info.where(F.col("_offset") > 0).drop("_goes_on")
    if state is None:  # otherwise there may be one for each key
        continued = F.broadcast(continued)
    starts = [c for c in continued.columns if c not in (PART, *keys)]
    joined = (_join_segments(ranged, continued, keys, "left").na.fill(0, [c for c in starts if c != "_prev"])
              .sortWithinPartitions(PART, *sort_cols))
    added = ["n long", "change double", "gain double", "loss double"]
    if periods:
        added += ["avg_gain double", "avg_loss double"]
    if isinstance(period, tuple):
        added.append("period int")
    out_schema = T.StructType([f for f in ranged.schema.fields if f.name != PART] + T.StructType.fromDDL(", ".join(added)).fields)

    def apply(batches):
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            bt = _Batch(pdf, keys, value, carry)
            res = pdf.drop(columns=[PART, *starts]).assign(n=bt.n, change=bt.change, gain=bt.gain, loss=bt.loss)
            if not periods:
                yield res
            ends = {}
            for p in periods:
                keep, gains, losses = bt.steps(p)
                g0, l0 = (pdf[c].to_numpy(dtype=np.float64) for c in _step_columns(p)[1:])
                if bt.cont:
                    first = bt.group == 0
                    g0, l0 = np.where(first, carry[p][0], g0), np.where(first, carry[p][1], l0)
                g, lo = rescaled(keep * g0 + gains, keep * l0 + losses)
                ends[p] = float(g[-1]), float(lo[-1])
                yield res.assign(avg_gain=g, avg_loss=lo, **({"period": np.int32(p)} if isinstance(period, tuple) else {}))
            carry = bt.next_carry() | ends

    return joined.mapInPandas(apply, out_schema)


def _segment_steps(joined: DataFrame, keys: list[str], value: str, periods: tuple[int, ...]) -> DataFrame:
    """One row per (task, key) segment: for each period, its composed smoothing step."""
    columns = [c for p in periods for c in _step_columns(p)]
    schema = T.StructType([*[joined.schema[c] for c in (PART, *keys)], *[T.StructField(c, T.DoubleType()) for c in columns]])

    def steps(batches):
        carry = None
        pending = None  # the row of the segment still open at the end of the last batch
        for pdf in batches:
            if len(pdf) == 0:
                continue
            bt = _Batch(pdf, keys, value, carry)
            last = np.r_[np.flatnonzero(bt.start)[1:] - 1, len(pdf) - 1]
            rows = pdf.iloc[last][[PART, *keys]].reset_index(drop=True)
            for p in periods:
                keep, gains, losses = (v[last] for v in bt.steps(p))
                if bt.cont:
                    k, g, lo = pending[_step_columns(p)].iloc[0]
                    keep[0], gains[0], losses[0] = rescaled(keep[0] * k, keep[0] * g + gains[0], keep[0] * lo + losses[0])
                rows = rows.assign(**dict(zip(_step_columns(p), (keep, gains, losses))))
            if pending is not None and not bt.cont:
                yield pending
            if len(rows) > 1:
                yield rows.iloc[:-1]
            pending, carry = rows.iloc[[-1]], bt.next_carry()
        if pending is not None:
            yield pending

    return joined.mapInPandas(steps, schema)


def _segment_starts(segments: DataFrame, keys: list[str], periods: tuple[int, ...]) -> DataFrame:
    """Replace each segment's steps by the averages before it: the steps of its key's earlier segments, composed in order."""

    def starts(batches):
        last, end = None, {}  # the key of the row before a batch, and the averages after it
        for pdf in batches:
            if len(pdf) == 0:
                continue
            first = np.zeros(len(pdf), dtype=bool)
            for c in keys:
                first[1:] |= pdf[c].values[1:] != pdf[c].values[:-1]
            first[0] = last is None or any(pdf[c].iloc[0] != v for c, v in zip(keys, last))
            for p in periods:
                a, g, lo = (pdf[c].to_numpy(dtype=np.float64, copy=True) for c in _step_columns(p))
                g_end, lo_end = end.get(p, (0.0, 0.0))
                if not first[0]:
                    g[0], lo[0], a[0] = a[0] * g_end + g[0], a[0] * lo_end + lo[0], 0.0
                _, g, lo = segmented_affine_scan(a, g, lo, first)
                before = np.where(first, 0.0, np.r_[g_end, g[:-1]]), np.where(first, 0.0, np.r_[lo_end, lo[:-1]])
                pdf = pdf.assign(**dict(zip(_step_columns(p)[1:], before)))
                end[p] = g[-1], lo[-1]
            last = [pdf[c].iloc[-1] for c in keys]
            yield pdf

    # A key's last segment has no steps; nothing follows it.
    filled = segments.na.fill(0.0, [c for p in periods for c in _step_columns(p)])
    return filled.repartition(*keys).sortWithinPartitions(*keys, PART).mapInPandas(starts, filled.schema)
