"""Words of whole texts as numbers, and corpus-wide counts of what a text holds.

Tables of all n-grams of a corpus are larger than any task's memory, and one
row for every n-gram of every text costs more than the texts.  Texts are
therefore dealt into chunks.  Every chunk asks for the totals of its distinct
hashes, packed into one row for each range of hashes, and gets the totals back
in the order in which it asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.session import checkpoint_dir

ship_by_value(__name__)

SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 21
#: Odd factors: of a byte's place within a word, and of the mixing steps.
PLACE, MIX = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(MIX)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(PLACE)
    return h ^ (h >> np.uint64(32))


def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of the words of many texts at once."""

    def __init__(self):
        self.value = mixed(np.arange(1, 257, dtype=np.uint64))
        self.value[list(SPACE)] = 0
        self.in_word = self.value != 0
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words start among them (one more at the end)."""
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        inside = self.in_word[data]
        starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
        if len(data) and inside[0]:
            starts = np.concatenate([[0], starts])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        hashes = np.empty(len(starts), dtype=np.uint64)
        lo = 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + SLICE_BYTES)))
            part = data[starts[lo]:starts[hi] if hi < len(starts) else len(data)]
            if len(part) > len(self.up):
                self.up, self.down = powers(PLACE, len(part)), powers(pow(PLACE, -1, 1 << 64), len(part))
            at = starts[lo:hi] - starts[lo]
            hashes[lo:hi] = np.add.reduceat(self.value[part] * self.up[:len(part)], at) * self.down[at]
            lo = hi
        return mixed(hashes), np.searchsorted(starts, begins)


def text_slices(texts: pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column into (first row, texts) of bounded size; null texts are empty."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        data = text.as_py() or b""
        held.append(data.lower() if lower else data)
        size += len(data)
        if size >= SLICE_BYTES:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with bytes of equal weight side by side, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def n_chunks(docs: DataFrame) -> int:
    """Two chunks for each shuffle partition, so that chunks grow with these, not with the corpus."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunks_of(docs: DataFrame, text_col: str, size: int) -> int:
    """As many chunks as keep each at about ``size`` bytes of text, and no fewer than ``n_chunks``."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(n_chunks(docs), -(-total // size))


def dealt(docs: DataFrame, id_col: str, text_col: str, parts: int | None = None) -> DataFrame:
    """Deal documents into chunks: (chunk, row, id, text).

    ``row`` is a hash of id and text and names the chunk.  Copies of a text
    under several ids go to different chunks.
    """
    parts = parts or n_chunks(docs)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    return rows.select(F.pmod("row", F.lit(parts)).cast("int").alias("chunk"), "row", "id", "text").repartition(parts // 2, "chunk")


def totals(chunks: DataFrame, tally: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], parts: int | None = None) -> DataFrame:
    """Corpus-wide totals of every chunk's hashes: (chunk, part, totals).

    ``tally`` returns the sorted distinct hashes of a chunk and their counts.
    The totals of a chunk's parts, in the order of ``part``, belong to these.
    There are as many ranges of hashes as ``parts``.
    """
    parts = parts or n_chunks(chunks)
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(rows: pa.Table) -> pa.Table:
        hashes, counts = tally(rows)
        cuts = [0, *np.searchsorted(hashes, bounds), len(hashes)]
        some = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
        own = [slice(cuts[i], cuts[i + 1]) for i in some]
        return pa.table({
            "part": pa.array(some, pa.int32()), "chunk": pa.array([rows["chunk"][0].as_py()] * len(some), pa.int32()),
            "hashes": pa.array([packed(np.diff(hashes[s], prepend=np.uint64(0))) for s in own], pa.binary()),
            "counts": pa.array([packed(counts[s]) for s in own], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(h), dtype=np.uint64) for h in rows["hashes"].to_pylist()]
        counts = np.concatenate([unpacked(c) for c in rows["counts"].to_pylist()])
        _, kind = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(kind, weights=counts)[kind].astype(np.uint64)
        found = np.split(sums, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({"chunk": rows["chunk"], "part": rows["part"], "totals": pa.array([packed(f) for f in found], pa.binary())})

    asked = chunks.groupBy("chunk").applyInArrow(ask, "part int, chunk int, hashes binary, counts binary")
    return asked.groupBy("part").applyInArrow(add, "chunk int, part int, totals binary")


def in_order(found: pa.Table) -> np.ndarray:
    """The totals of one chunk, in the order of its hashes."""
    rows = found.sort_by("part")["totals"].to_pylist()
    return np.concatenate([np.zeros(0, dtype=np.uint64), *map(unpacked, rows)]).astype(np.int64)


def written(df: DataFrame) -> DataFrame:
    """Write a frame as a table below the shared checkpoint folder and read it from there."""
    path = f"{checkpoint_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
