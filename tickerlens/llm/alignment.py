"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes; where tokens of both end at one byte, the
tokens since the last such place form a group.  The ends of both are merged
along a path, which diagonals cut into pieces of equal work: a binary search
on each diagonal finds how many ends of either side come before it.  A piece
yields the overlaps of its tokens on its own, and groups that reach over a
border are put together from the pieces' overlaps in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import per_text, worker_state
from tickerlens.llm.corpus_counts import written
from tickerlens.llm.packing import Encoder

ship_by_value(__name__)

#: Ends that a piece merges, and tokens whose alignment a task holds at a time.
PIECE, SLICE = 1 << 16, 1 << 20


def load_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Read a sentencepiece model; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def rank_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every token of a rank file, by id."""
    rows = [line.split() for line in ranks.splitlines()]
    out = [b""] * (max(int(rank) for _, rank in rows) + 1)
    for token, rank in rows:
        out[int(rank)] = base64.b64decode(token)
    return out


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece of a model, by id: U+2581 stands for a space, <0xHH> for one byte."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]


class Pair:
    """Two tokenizers: A takes a space and the text, B adds that space itself."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.a, self.b = Encoder(ranks), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes, self.b_bytes = rank_bytes(ranks), piece_bytes(self.b)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids of both as little-endian 32-bit integers; none if either loses a byte of the text."""
        if not text:
            return b"", b""
        a, b, data = self.a.ids(" " + text), self.b.encode([text], num_threads=1)[0], b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return b"", b""
        return a.astype("<u4").tobytes(), np.array(b, dtype="<u4").tobytes()


def on_diagonal(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[int, int]:
    """How many ends of a and of b are among the first ``steps`` of both; equal ends stay together."""
    lo, hi = max(0, steps - len(b)), min(steps, len(a))
    while lo < hi:
        mid = (lo + hi) // 2
        if a[mid] <= b[steps - 1 - mid]:
            lo = mid + 1
        else:
            hi = mid
    j = steps - lo
    return lo, j + int(0 < lo and j < len(b) and a[lo - 1] == b[j])


def piece_overlaps(a: np.ndarray, b: np.ndarray, start: tuple[int, int], stop: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Pairs of tokens (i, j) that share bytes up to an end in the piece, and whether both end there."""
    (i0, j0), (i1, j1) = start, stop
    i, j = np.arange(i0, i1), np.arange(j0, j1)
    over_a, over_b = j0 + np.searchsorted(b[j0:j1], a[i0:i1]), i0 + np.searchsorted(a[i0:i1], b[j0:j1])
    together = np.zeros(len(i), dtype=bool)
    inside = over_a < j1
    together[inside] = b[over_a[inside]] == a[i[inside]]
    alone = np.ones(len(j), dtype=bool)
    alone[over_a[together] - j0] = False
    left, right = np.concatenate([i, over_b[alone]]), np.concatenate([over_a, j[alone]])
    order = np.argsort(left + right, kind="stable")
    return left[order], right[order], np.concatenate([together, np.zeros(alone.sum(), dtype=bool)])[order]


def overlaps(a: np.ndarray, b: np.ndarray, piece: int | None = None) -> tuple[np.ndarray, ...]:
    """All overlaps of the tokens with the ascending ends ``a`` and ``b``, from pieces of equal work."""
    total, piece = len(a) + len(b), piece or PIECE
    cuts = [on_diagonal(a, b, min(s, total)) for s in range(0, total + piece, piece)]
    made = [piece_overlaps(a, b, *cut) for cut in zip(cuts, cuts[1:])]
    return tuple(np.concatenate(c) for c in zip(*made)) if made else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))


class Aligned:
    """The aligned tokens of several texts, one after the other."""

    def __init__(self, a: list[bytes], b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(x), dtype="<u4") for x in (a, b))
        # Tokens of both sides of a text cover the same bytes, so every text ends where both end.
        self.a_at, self.b_at = (np.cumsum([0, *(len(t) // 4 for t in x)]) for x in (a, b))
        left, right, together = overlaps(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))
        self.last_a, self.last_b = left[together], right[together]
        self.groups_at = np.searchsorted(self.last_a, self.a_at)

    def pairs(self) -> np.ndarray:
        """Ids of the two tokens at the end of every group, as one number."""
        return self.a[self.last_a].astype(np.int64) << 32 | self.b[self.last_b]

    def group_texts(self) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3``: the ids of every text's groups in order."""
        of_a = np.searchsorted(self.last_a, np.arange(len(self.a)))
        of_b = np.searchsorted(self.last_b, np.arange(len(self.b)))
        place_a = np.arange(len(self.a)) + np.concatenate([[0], self.last_b + 1])[of_a]
        place_b = np.arange(len(self.b)) + self.last_a[of_b] + 1
        marks_a, marks_b = np.full(len(self.a), ord(",")), np.full(len(self.b), ord(","))
        marks_a[self.last_a], marks_b[self.last_b] = ord("|"), ord(";")
        marks_b[self.b_at[1:][np.diff(self.b_at) > 0] - 1] = 0
        ids = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        ids[place_a], ids[place_b] = self.a, self.b
        width = len(str(ids.max(initial=0)))
        chars = np.zeros((len(ids), width + 1), dtype=np.uint8)
        for k in range(width):  # decimal digits, from the last one
            some = ids > 0 if k else slice(None)
            chars[some, width - 1 - k] = ids[some] % 10 + ord("0")
            ids //= 10
        chars[place_a, width], chars[place_b, width] = marks_a, marks_b
        used = np.concatenate([[0], np.cumsum((chars != 0).sum(axis=1))])
        flat = chars.ravel()
        ends = used[self.a_at + self.b_at].astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat[flat != 0])])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """(first row, ids of A, ids of B) of successive rows with a bounded number of tokens."""
    a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
    first, held = 0, 0
    for row in range(len(a)):
        held += len(a[row]) + len(b[row])
        if held >= 4 * SLICE or row + 1 == len(a):
            yield first, a[first:row + 1], b[first:row + 1]
            first, held = row + 1, 0


def align(docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in every text.

    A link joins two tokens that end at the same byte; its count tells how many
    links of the corpus join the same two ids.  Returns one row per input row:
    the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose count is the highest of their B id), ``count_sum`` (over links),
    ``n_overlaps`` (token pairs that share bytes) and ``groups`` (ids of each
    group, as ``a1,a2|b1;a3|b2,b3``).  Special tokens in a text are plain text.
    Null and empty texts, and texts that a tokenizer changes, have no tokens.
    """
    key = ("alignment", hashlib.sha256(ranks + pieces).hexdigest())

    def make():
        both = worker_state(key, lambda: Pair(ranks, pieces))
        return lambda texts: list(zip(*map(both.encode, texts))) or [[], []]

    encoded = written(per_text(docs, make, "a binary, b binary", id_col, text_col).withColumnRenamed(id_col, "id"))
    vocabularies = rank_bytes(ranks), piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=pieces))
    sizes = [np.array([len(t) for t in v]) for v in vocabularies]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for _, a, b in slices(batch):
                some, n = np.unique(Aligned(a, b, *sizes).pairs(), return_counts=True)
                seen, kind = np.unique(np.concatenate([seen, some]), return_inverse=True)
                times = np.bincount(kind, weights=np.concatenate([times, n]), minlength=len(seen)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], names=["pair", "n"])

    # Two tokens that end together are equal or one is the end of the other, so there are at
    # most as many pairs as bytes in both vocabularies, whatever the corpus.
    counts = encoded.select("a", "b").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    pairs, times = counts["pair"].to_numpy(), counts["n"].to_numpy()
    best = np.zeros(len(sizes[1]), dtype=np.int64)
    np.maximum.at(best, pairs & 0xFFFFFFFF, times)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_overlaps"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, a, b in slices(batch):
                some = Aligned(a, b, *sizes)
                found = some.pairs()
                n = times[np.searchsorted(pairs, found)] if len(found) else found
                of_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[some.groups_at])
                n_a, n_b, groups = np.diff(some.a_at), np.diff(some.b_at), np.diff(some.groups_at)
                made = [n_a, n_b, groups, groups, of_text(n == best[found & 0xFFFFFFFF]), of_text(n), n_a + n_b - groups]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(a)), *(pa.array(m, pa.int64()) for m in made),
                                                  some.group_texts().cast(pa.string())], names=["id", *numbers, "groups"])

    id_type = encoded.schema["id"].dataType.simpleString()
    made = encoded.mapInArrow(judge, f"id {id_type}, {', '.join(f'{n} long' for n in numbers)}, groups string")
    return made.withColumnRenamed("id", id_col)
