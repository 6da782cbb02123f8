"""Hard negatives for contrastive training, mined around anchor vectors.

An anchor's positives are its best scored rows of the same label.  Hard
negatives score nearly as high as a positive but have another label.

Anchors meet all rows in blocks.  Within a block the anchors hang together in a
minimum spanning tree.  A row's score at an anchor differs from that at its
parent by at most the length of their edge times the row's norm, so only rows
whose bounds reach into the wanted range are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import checkpointed

ship_by_value(__name__)

#: Numbers in a block of anchors and in a block of rows.
ANCHOR_NUMBERS, ROW_NUMBERS = 1 << 17, 1 << 20
EXACT = 1 << 53
CELL = ["dim", "anchors", "rows"]


def spanning_tree(points: np.ndarray) -> list[list[tuple[int, float]]]:
    """Children of every point, with their distance, in a minimum spanning tree from point 0."""
    children: list[list[tuple[int, float]]] = [[] for _ in points]
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), dtype=int)
    left, at = np.ones(len(points), dtype=bool), 0
    for _ in range(len(points) - 1):
        left[at] = False
        far = np.linalg.norm(points - points[at], axis=1)
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], at
        at = int(np.where(left, near, np.inf).argmin())
        children[parent[at]].append((at, float(near[at])))
    return children


@dataclass
class Vectors:
    """Rows of a block in ascending order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        """Of rows that repeat an id, the first by label and components counts."""
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        values = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            order = np.lexsort((*values.T[::-1], labels, ids))
            order = order[np.diff(ids[order], prepend=ids.min() - 1) > 0]
        return cls(ids[order], labels[order], values[order])

    def where(self, some: np.ndarray) -> Vectors:
        return Vectors(self.ids[some], self.labels[some], self.values[some])


def rescored(anchors: Vectors, rows: Vectors, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and exact scores of the rows that ``wanted(anchor, low, high)`` picks by their bounds."""
    top = [float(np.abs(v.values.astype(float)).max(initial=0)) for v in (anchors, rows)]
    kind = np.float64 if top[0] * top[1] * rows.values.shape[1] < EXACT else np.int64
    points, values = anchors.values.astype(kind), rows.values.astype(kind)
    norms = np.linalg.norm(values.astype(float), axis=1)
    children = spanning_tree(points.astype(float))
    first = (values @ points[0]).astype(float)
    stack = [(0, 0.0, first, first)]
    while stack:
        at, edge, low, high = stack.pop()
        reach = edge * norms * (1 + 1e-9) + np.abs(low) * 1e-12 if edge else 0.0  # more than rounding can take away
        low, high = low - reach, high + reach
        some = np.flatnonzero(wanted(at, low, high))
        scores = (values[some] @ points[at]).astype(np.int64)
        low[some] = high[some] = scores
        yield at, some, scores
        stack += [(child, length, low, high) for child, length in children[at]]


def best_of_label(anchors: Vectors, rows: Vectors, n: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, row, score) of each anchor's ``n`` best other rows of its label."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        own, others = anchors.where(anchors.labels == label), rows.where(rows.labels == label)

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            low = np.where(others.ids == own.ids[at], -np.inf, low)
            return high >= (np.partition(low, len(low) - n)[len(low) - n] if len(low) > n else -np.inf)

        for at, some, scores in rescored(own, others, wanted):
            other = others.ids[some] != own.ids[at]
            some, scores = some[other], scores[other]
            for k in np.argsort(-scores, kind="stable")[:n]:
                yield int(own.ids[at]), int(others.ids[some[k]]), int(scores[k])


def best_in_range(anchors: Vectors, rows: Vectors, positives: dict[int, list[tuple[int, int]]], n: int, low_percent: int,
                  high_percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, positive, its score, row, score) of the ``n`` best rows of other labels in the range below each positive."""
    def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = [s for _, s in positives[int(anchors.ids[at])]]
        least, most = min(scores) * low_percent / 100, max(scores) * high_percent / 100
        return (high >= least - 1) & (low <= most + 1) & (rows.labels != anchors.labels[at])

    for at, some, scores in rescored(anchors, rows, wanted):
        order = np.argsort(-scores, kind="stable")
        falling = -scores[order]
        anchor = int(anchors.ids[at])
        for positive, score in positives[anchor]:
            # Whole numbers: the greatest score within the range, and the least one.
            lo, hi = np.searchsorted(falling, -(score * high_percent // 100)), np.searchsorted(falling, score * low_percent // -100, side="right")
            for k in order[lo:min(hi, lo + n)]:
                yield anchor, positive, score, int(rows.ids[some[k]]), int(scores[k])


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Mine hard negatives for every anchor and positive.

    ``is_anchor`` is a condition on the column ``id``.  Components become whole
    numbers, floor(scale * x), and a score is an inner product of these, which
    must fit into 64 bits.  Higher scores come first, then smaller ids.  An
    anchor's positives are its first other rows of the same label; the hard
    negatives of a positive are the first rows of other labels that score from
    ``low_percent`` to ``high_percent`` of it.  Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).  Rows without an id, a
    label or a vector, or with a null or non-finite component, take no part,
    and vectors meet only those of their length.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & usable)
    rows = rows.select("id", "label", F.size("v").alias("dim"), F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
    anchors = rows.where(is_anchor).select([F.col(c).alias(c) for c in rows.columns])  # columns of its own, as it meets ``rows``
    numbers = [(df.agg(F.sum("dim")).first()[0] or 0) for df in (anchors, rows)]
    n_anchors, n_rows = (int(-(-n // size)) or 1 for n, size in zip(numbers, (ANCHOR_NUMBERS, ROW_NUMBERS)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def in_cells(df: DataFrame, *more: str) -> DataFrame:
        return df.select("dim", block(n_anchors).alias("anchors"), every(n_rows).alias("rows"), "id", "label", "v", *more).groupBy(*CELL)

    row_cells = rows.select("dim", every(n_anchors).alias("anchors"), block(n_rows).alias("rows"), "id", "label", "v").groupBy(*CELL)

    def table(found: Iterator[tuple], names: list[str]) -> pa.Table:
        columns = list(zip(*found)) or [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    def first(df: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    def find_positives(a: pa.Table, r: pa.Table) -> pa.Table:
        found = best_of_label(Vectors.of(a), Vectors.of(r), positives) if a.num_rows and r.num_rows else ()
        return table(found, ["id", "positive_id", "positive_score"])

    near = in_cells(anchors).cogroup(row_cells).applyInArrow(find_positives, "id long, positive_id long, positive_score long")
    near = first(near, ["id"], "positive_score", "positive_id", positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def find_negatives(a: pa.Table, r: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not a.num_rows or not r.num_rows:
            return table((), names)
        of = {i: [(p["positive_id"], p["positive_score"]) for p in some] for i, some in zip(a["id"].to_pylist(), a["positives"].to_pylist())}
        return table(best_in_range(Vectors.of(a), Vectors.of(r), of, negatives, low_percent, high_percent), names)

    hard = in_cells(anchors.join(checkpointed(near), "id"), "positives").cogroup(row_cells).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
