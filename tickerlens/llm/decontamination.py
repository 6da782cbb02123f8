"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are compared as word sequences.  Shared seeds of
a few words, found by rolling hash, name the items that a document may hold.
For each such item the longest common run of words that overlaps no earlier
one is marked, again and again, down to the length of a seed.  The share of
the item's words that end up marked also finds passages whose parts stand in
another order.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickerlens._shipping import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"\w+")
BASE = 6364136223846793005


def words(text: str | None) -> list[str]:
    """Lower-case words; white space, punctuation and markup are left out."""
    return WORD.findall((text or "").lower())


def rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` ids (Karp-Rabin, modulo 2^64)."""
    out = np.zeros(max(0, len(ids) - length + 1), dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(BASE) + ids[i:i + len(out)].astype(np.uint64)
    return out


class Items:
    """Benchmark items as word ids, with an index of their seeds.

    All items' words lie one after another, so that a seed's place names its item too.
    """

    def __init__(self, seed: int, items: list[tuple[int, str | None]]):
        self.ids: dict[str, int] = {}
        self.items = []
        seeds: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        end = 0
        for key, text in items:
            tokens = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)], dtype=np.int64)
            if len(tokens):
                length = min(seed, len(tokens))  # an item shorter than a seed is its own seed
                hashes = rolling(tokens, length)
                seeds[length].append((hashes, end + np.arange(len(hashes))))
                self.items.append((key, tokens, length))
                end += len(tokens)
        self.sizes = np.array([len(tokens) for _, tokens, _ in self.items], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.seeds = {}
        for length, found in seeds.items():
            hashes, places = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(hashes, kind="stable")
            self.seeds[length] = hashes[order], places[order]

    def tiles(self, text: str | None, coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """(item, marked words, item's words, longest tile) for each item of which the share ``coverage`` is marked.

        Words outside shared seeds are never marked.  Items whose shared seeds cover
        too few words are left out before any tiling, so a phrase that many items
        have in common costs little.
        """
        get = self.ids.get
        tokens = np.array([get(w, 0) for w in words(text)], dtype=np.int64)
        unknown = np.concatenate([[0], np.cumsum(tokens == 0)])
        for length, (known, places) in self.seeds.items():
            if len(tokens) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            hashes = rolling(tokens, length)[starts]
            order = np.argsort(hashes, kind="stable")
            distinct, first = np.unique(hashes[order], return_index=True)
            lo, hi = np.searchsorted(known, distinct, "left"), np.searchsorted(known, distinct, "right")
            shared = np.flatnonzero(hi > lo)
            if not len(shared):
                continue
            at = np.sort(np.concatenate([places[lo[k]:hi[k]] for k in shared]))
            item = np.searchsorted(self.begins, at, "right") - 1
            last = np.append(item[1:] != item[:-1], True)
            reach = np.where(last, length, np.minimum(np.diff(at, append=0), length))
            able = np.bincount(item, reach, len(self.items)) >= coverage * self.sizes
            able &= np.bincount(item, minlength=len(self.items)) > 0
            seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for k in shared if able.any() else ():
                at = places[lo[k]:hi[k]]
                item = np.searchsorted(self.begins, at, "right") - 1
                fit = able[item]
                if fit.any():
                    here = starts[order[first[k]:first[k + 1] if k + 1 < len(first) else None]].tolist()
                    for i, j in zip(item[fit].tolist(), (at - self.begins[item])[fit].tolist()):
                        seeds[i].extend((start, j) for start in here)
            for i, pairs in seeds.items():
                key, own, _ = self.items[i]
                marked, longest = tile(tokens, own, pairs, length)
                if marked and marked >= coverage * len(own):
                    yield key, marked, len(own), longest


def tile(left: np.ndarray, right: np.ndarray, seeds: list[tuple[int, int]], least: int) -> tuple[int, int]:
    """Greedy tiling of two sequences from their shared seeds.

    Returns how many words of ``right`` are marked and the longest tile.
    """
    runs: dict[int, list[list[int]]] = defaultdict(list)
    for i, j in sorted(seeds):
        if not np.array_equal(left[i:i + least], right[j:j + least]):
            continue
        diagonal = runs[i - j]
        if diagonal and diagonal[-1][0] + diagonal[-1][1] >= i:
            diagonal[-1][1] = i + least - diagonal[-1][0]
        else:
            diagonal.append([i, least])
    queue = [(-size, i, i - shift) for shift, found in runs.items() for i, size in found]
    heapq.heapify(queue)
    left_used, right_used = np.zeros(len(left), dtype=bool), np.zeros(len(right), dtype=bool)
    longest = 0
    while queue:
        size, i, j = heapq.heappop(queue)
        taken = left_used[i:i - size] | right_used[j:j - size]
        if not taken.any():
            left_used[i:i - size] = right_used[j:j - size] = True
            longest = max(longest, -size)
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[1], taken, [1]])))  # free stretches compete again
        for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if hi - lo >= least:
                heapq.heappush(queue, (lo - hi, i + lo, j + lo))
    return int(right_used.sum()), longest


def item_blocks(items: DataFrame, seed: int, block_words: int) -> Iterator[Broadcast]:
    """Send the items (key, text) to the tasks in blocks of about ``block_words`` words."""
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    n_blocks = size // block_words + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "key"), F.lit(n_blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast((seed, [tuple(r) for r in rows]))


def contaminated(docs: DataFrame, items: DataFrame, seed: int = 5, coverage: float = 0.5, block_words: int = 2_000_000,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that they hold.

    Returns (id, item, marked_words, item_words, longest_tile, coverage) where
    at least the share ``coverage`` of the item's words is marked.  Null and
    empty texts match nothing; repeated rows are judged one by one.  An item
    shorter than ``seed`` is held by every document that has its words in a row,
    so leave out items of a word or two.  Each block of items takes one pass over
    the documents.
    """
    items = items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("string").alias("text"))
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = StructType([source.schema[0], StructField(item_col, items.schema["key"].dataType)] + StructType.fromDDL(
        "marked_words int, item_words int, longest_tile int, coverage double").fields)
    target = to_arrow_schema(schema)

    def search(sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(*sent.value)
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    for key, marked, own, longest in index.tiles(text, coverage):
                        rows.append(row)
                        found.append((key, marked, own, longest, marked / own))
                if rows:
                    ids = batch.column(0).take(pa.array(rows)).cast(target[0].type)
                    made = [pa.array(c, type=f.type) for c, f in zip(zip(*found), list(target)[1:])]
                    yield pa.RecordBatch.from_arrays([ids, *made], schema=target)
        return source.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, [search(b) for b in item_blocks(items, seed, block_words)])


def without_items(docs: DataFrame, items: DataFrame, seed: int = 5, coverage: float = 0.5, block_words: int = 2_000_000,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``contaminated`` would not list, unchanged, without a shuffle."""
    items = items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("string").alias("text"))
    at = docs.columns.index(text_col)

    def clean(rest: DataFrame, sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(*sent.value)
            for batch in batches:
                texts = batch.column(at).to_pylist()
                yield batch.filter(pa.array([next(index.tiles(t, coverage), None) is None for t in texts], pa.bool_()))
        return rest.mapInArrow(run, docs.schema)

    return reduce(clean, item_blocks(items, seed, block_words), docs)
