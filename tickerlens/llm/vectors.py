"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are sums of one random codeword per part of the vector, so
many directions come from few codewords and the ones that a vector exceeds are
listed without trying all.  Vectors that exceed a common direction are compared
exactly.  A pair is counted at its first common direction only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import blocks, checkpointed, components, sorted_groups

ship_by_value(__name__)

PARTS = 4
CODE_BITS = 24


class CapFilters:
    """Random product code of filter directions for one dimension.

    The cap height is 4 standard deviations of a random unit vector's product
    with a direction (0.5 at most), and there are so many directions that a
    vector exceeds about ``expected`` of them.
    """

    def __init__(self, dim: int, expected: float, seed: int = 11):
        self.height = min(0.5, 4 / dim ** 0.5)
        t = np.linspace(-1, 1, 200_001)[1:-1]
        density = (1 - t * t) ** ((dim - 3) / 2)
        share = density[t >= self.height].sum() / density.sum()
        words = int(np.clip(np.ceil((expected / share) ** (1 / PARTS)), 2, 1 << (CODE_BITS // PARTS)))
        random = np.random.default_rng(seed)
        self.cuts = [a for a in np.array_split(np.arange(dim), PARTS)]
        self.codes = []
        for cut in self.cuts:
            code = random.standard_normal((words if len(cut) else 1, len(cut)))
            norm = np.linalg.norm(code, axis=1, keepdims=True)
            self.codes.append(code / np.where(norm > 0, norm, 1) / sum(len(c) > 0 for c in self.cuts) ** 0.5)

    def exceeded(self, unit: np.ndarray, least: int) -> np.ndarray:
        """Sorted ids of the directions whose cap holds the vector.

        Where those are fewer than ``least``, the cap is lowered to that many.
        """
        a, b, c, d = (code @ unit[cut] for code, cut in zip(self.codes, self.cuts))
        left, right = np.add.outer(a, b).ravel(), np.add.outer(c, d).ravel()
        top = np.add.outer(np.sort(left)[::-1][:least], np.sort(right)[::-1][:least]).ravel()
        height = min(self.height, np.sort(top)[::-1][:least][-1])
        i, j = np.flatnonzero(left >= height - right.max() - 1e-12), np.flatnonzero(right >= height - left.max() - 1e-12)
        x, y = np.nonzero(np.add.outer(left[i], right[j]) >= height)
        return np.sort(i[x].astype(np.int64) * len(right) + j[y])


def linked_in_block(vectors: np.ndarray, copies: np.ndarray, codes: list[np.ndarray], code: int, chunk: np.ndarray,
                    cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block: copies linked here first, and the first vector of its local component."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if chunk.min() != chunk.max():
        near &= chunk[:, None] != chunk[None, :]
    earlier = [c[c < code] for c in codes]
    flat = np.concatenate(earlier)
    ids, place = np.unique(flat, return_inverse=True)
    has = np.zeros((len(vectors), len(ids)), dtype=np.float32)
    has[np.repeat(np.arange(len(earlier)), [len(e) for e in earlier]), place] = 1
    counted = (near & (has @ has.T == 0)) @ copies
    root = np.full(len(vectors), -1)
    for start in range(len(vectors)):
        if root[start] < 0:
            root[start], queue = start, [start]
            while queue:
                new = np.flatnonzero(near[queue.pop()] & (root < 0))
                root[new] = start
                queue.extend(new)
    return counted, root


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, expected: float = 16, least: int = 24, block_rows: int = 1024, id_col: str = "vec_id",
                    vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of one (integer) group whose cosine, in double precision, is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (the id is
    that one).  Rows with a null group, or a vector that is null, empty, zero
    or holds a null or non-finite number, link with nothing.  Equal vectors are
    compared once and count with their copies.  Links are exact; a pair without
    a common direction is missed, which ``expected`` and ``least`` make rare.
    """
    rows = vectors.select(F.col(id_col), F.col(group_col).cast("long").alias("_group"), F.col(vector_col).cast("array<double>").alias("_v"))
    usable = (F.col("_group").isNotNull() & F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("_v", lambda x: x != 0))
    rows = rows.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    distinct = (rows.where("_usable").groupBy("_group", "_v").agg(F.min(id_col).alias("least"), F.count("*").alias("copies"))
                .withColumn("uid", F.monotonically_increasing_id()))
    distinct = checkpointed(distinct)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, CapFilters] = {}
        for batch in batches:
            codes = []
            for v in batch.column(1).to_pylist():
                v = np.array(v)
                if len(v) not in filters:
                    filters[len(v)] = CapFilters(len(v), expected)
                codes.append(filters[len(v)].exceeded(v / np.linalg.norm(v), least))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.list_(pa.int64()))], names=["uid", "codes"])

    decoded = checkpointed(distinct.select("uid", "_v").mapInArrow(decode, "uid long, codes array<long>"))
    postings = decoded.join(distinct.select("uid", "_group"), "uid").select(
        "uid", F.explode("codes").alias("_code"), "_group").select(
        (F.shiftleft("_group", CODE_BITS) + F.col("_code")).alias("key"), "uid")
    dealt = (blocks(postings, "key", "uid", block_rows).join(decoded, "uid").join(distinct.select("uid", "_v", "copies"), "uid")
             .select("key", "lo", "hi", "chunk", "uid", "copies", "codes", "_v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            code = group.column("key")[0].as_py() & ((1 << CODE_BITS) - 1)
            numbers = {c: group.column(c).to_numpy() for c in ("chunk", "uid", "copies")}
            codes = [np.array(c, dtype=np.int64) for c in group.column("codes").to_pylist()]
            values = group.column("_v").to_pylist()
            sizes = np.array([len(v) for v in values])
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                counted, root = linked_in_block(np.array([values[i] for i in at]), numbers["copies"][at], [codes[i] for i in at],
                                                code, numbers["chunk"][at], cosine)
                uid = numbers["uid"][at]
                some = (counted > 0) | (root != np.arange(len(at)))
                yield pa.RecordBatch.from_arrays([pa.array(uid[some]), pa.array(counted[some].astype(np.int64)), pa.array(uid[root][some])],
                                                 names=["uid", "n", "peer"])

    found = checkpointed(dealt.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
                         .mapInArrow(compare, "uid long, n long, peer long"))
    member = components(found.select("uid", "peer")).withColumnRenamed("id", "uid").join(distinct.select("uid", "least"), "uid")
    best = member.select("uid", "root").join(member.groupBy("root").agg(F.min("least").alias("best")), "root").select("uid", "best")
    counts = found.groupBy("uid").agg(F.sum("n").alias("n"))
    known = checkpointed(distinct.join(best, "uid", "left").join(counts, "uid", "left").select(
        "_group", "_v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("best", "least").alias("component_id")))
    linked = rows.where("_usable").join(known, ["_group", "_v"]).select(id_col, "n_links", "component_id")
    alone = rows.where("not _usable").select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col(id_col) == F.col("component_id"))
