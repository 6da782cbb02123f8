"""Token-id sequences of fixed length for training, packed best fit decreasing.

Every document becomes its tokens and an end token.  Documents longer than a
sequence are split without loss.  Pieces go, longest first, to the open
sequence with the least room that still holds them; a segment tree over the
amounts of room finds it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import worker_state

ship_by_value(__name__)

#: Split pattern that belongs to the rank file.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Read a rank file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})


class Encoder:
    """Token ids of any text.

    The library's own splitter fails on white space of about a million
    characters.  Texts with long runs of it are split here instead, and every
    piece is encoded as a whole.
    """

    LONG = 100_000

    def __init__(self, ranks: bytes):
        self.ranks, self.tokens, self.whole = ranks, encoding(ranks), None
        self.long_space, self.split = regex.compile(rf"\s{{{self.LONG}}}"), regex.compile(PATTERN)

    def ids(self, text: str) -> np.ndarray:
        if len(text) < self.LONG or not self.long_space.search(text):
            return self.tokens.encode_to_numpy(text, disallowed_special=())
        self.whole = self.whole or encoding(self.ranks, "(?s:.+)")
        return np.concatenate([self.whole.encode_to_numpy(piece, disallowed_special=()) for piece in self.split.findall(text)])


class Room:
    """Open sequences by the room they have left, in a segment tree."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += n
            at >>= 1

    def put(self, room: int, name: int) -> None:
        self.bins[room].append(name)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, name) of the tightest sequence with at least this room."""
        at = least + self.leaves
        if not self.open[at]:
            while at > 1 and (at & 1 or not self.open[at + 1]):  # up until a right neighbour has one
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; no piece is longer than ``length``."""
    room, packed = Room(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = room.take(sizes[i])
        if found is None:
            found = length, len(packed)
            packed.append([])
        packed[found[1]].append(i)
        if found[0] > sizes[i]:
            room.put(found[0] - sizes[i], found[1])
    return packed


def pack(docs: DataFrame, ranks: bytes, end_id: int, length: int = 4096, window_tokens: int = 4_000_000, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into rows of ``length`` token ids.

    Each task packs its own documents in windows of about ``window_tokens``, so
    nothing is shuffled and memory is bounded.  Columns: ``pack_id``;
    ``doc_ids`` and ``doc_offsets`` (document and first token of each segment);
    ``cu_seqlens`` (0 and the ends of the segments); ``input_ids`` (little-endian
    32-bit, filled up with ``end_id``) and ``position_ids`` (the same, restarting
    at 0 with each segment and in the fill).  A null or empty text is an end
    token alone.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    schema = StructType.fromDDL("doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary")
    target = to_arrow_schema(schema)

    def rows(pieces: list[tuple[int | None, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        count = np.arange(length, dtype="<i4")
        out = []
        for members in best_fit_decreasing([len(p[2]) for p in pieces], length):
            ends = np.cumsum([0] + [len(pieces[i][2]) for i in members])
            ids, positions = np.full(length, end_id, dtype="<i4"), count.copy()
            for i, lo, hi in zip(members, ends, ends[1:]):
                ids[lo:hi], positions[lo:hi] = pieces[i][2], count[:hi - lo]
            positions[ends[-1]:] = count[:length - ends[-1]]
            out.append(([pieces[i][0] for i in members], [pieces[i][1] for i in members], ends.tolist(), ids.tobytes(), positions.tobytes()))
            if len(out) == 256:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_state(("tiktoken", hash(ranks)), lambda: Encoder(ranks))
        pieces, held = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokens.ids(text.as_py() or ""), end_id).astype("<i4")
                pieces += [(key, lo, ids[lo:lo + length]) for lo in range(0, len(ids), length)]
                held += len(ids)
                if held >= window_tokens:
                    yield from rows(pieces)
                    pieces, held = [], 0
        yield from rows(pieces)

    packed = source.mapInArrow(run, schema)
    return packed.select(F.monotonically_increasing_id().alias("pack_id"), "*")
