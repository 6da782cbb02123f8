"""Helpers shared by the corpus operators: mapping over whole texts, blocked
comparison of large buckets, and connected components."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickerlens._shipping import ship_by_value
from tickerlens.session import checkpoint_dir

ship_by_value(__name__)


def worker_state(key: tuple, make: Callable):
    """An object kept for the life of a Python worker.  Workers serve many
    tasks, so automata and memo tables are built once per worker, not per task."""
    kept = sys.__dict__.setdefault("_tickerlens_worker_state", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def in_fold(id_col: Column, parts: int, part: int) -> Column:
    """True for rows of one hash fold of their id; rows without an id are in none."""
    return F.coalesce(F.crc32(id_col.cast("string")) % parts == part, F.lit(False))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def per_text(docs: DataFrame, make: Callable[[], Callable], fields: str, id_col: str = "doc_id",
             text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Map every whole text to one row of its id, the columns in ``keep`` and ``fields``.

    ``make()`` runs once per task and returns a function from a list of texts
    (None for null) to one list or array per field.  Only the named columns are
    read, so further columns of ``docs`` cannot clash.
    """
    source = docs.select(F.col(text_col).cast("string").alias("_text"), F.col(id_col), *keep)
    added = StructType.fromDDL(fields)
    schema = StructType([StructField(f.name, f.dataType, True) for f in source.schema.fields[1:]] + added.fields)
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            made = apply(batch.column(0).to_pylist())
            kept = batch.columns[1:]
            arrays = [c.cast(f.type) for c, f in zip(kept, target)]
            arrays += [pa.array(c, type=f.type) for c, f in zip(made, list(target)[len(kept):])]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return source.mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Cut a stream sorted by its first integer columns into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for lo, hi in pairwise(cuts):
            key = tuple(keys[lo])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def blocks(postings: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """Deal out the buckets of an inverted index as blocks of bounded size.

    ``postings`` holds one row per (key, item).  Buckets of one item are left
    out.  A bucket of more than ``size`` items is cut into chunks; every chunk
    and every pair of chunks becomes a block, so no block exceeds about twice
    ``size``, whatever the size of the bucket.  Returns (key, lo, hi, chunk,
    item).  Items of one chunk meet where ``lo = hi``, others where ``lo`` and
    ``hi`` are their chunks.
    """
    counts = postings.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / F.lit(size)).cast("int")
    both = postings.join(counts, key).withColumn("_k", chunks)
    both = both.withColumn("chunk", F.pmod(F.xxhash64(item, F.lit(7)), F.col("_k")).cast("int"))
    both = both.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    return both.select(key, F.least("chunk", "_other").alias("lo"), F.greatest("chunk", "_other").alias("hi"), "chunk", item)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, fully distributed.

    ``edges`` has two long columns.  Returns (id, root) for every id that has
    an edge to another one; ``root`` is one id of the component.  Each round
    hooks every vertex to its smallest neighbour and contracts the graph, so
    with hash-like ids a constant share of the vertices goes each time.  State
    between rounds lies in the shared checkpoint folder.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    levels = []
    while True:
        edges = checkpointed(edges)
        if edges.isEmpty():
            break
        ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = checkpointed(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                            .select("id", F.least("id", "near").alias("root")))
        levels.append(hook)
        left = hook.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        right = hook.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        edges = (edges.join(left, "a").join(right, "b").where("ra <> rb")
                 .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    if not levels:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = levels.pop()
    while levels:
        up = found.select(F.col("id").alias("root"), F.col("root").alias("top"))
        found = levels.pop().join(up, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
        found = checkpointed(found)
    return found
