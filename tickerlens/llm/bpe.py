"""Exact byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding.
An Aho-Corasick automaton over the vocabulary gives the tokens that end at a
position, longest first; the right one is compatible with the last token of
what stands before it.  Following the last tokens back from the end gives the
ids.  Two tokens are compatible if no merge across their border comes before
the merges that build them.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import per_text, worker_state

ship_by_value(__name__)

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60
#: Bounds of each memo of encoded pieces, words and token pairs that a worker keeps.
MEMO_ENTRIES = 400_000
LONGEST_KEPT = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Bpe:
    """Encoder and decoder for a ``tokenizers`` JSON file of a byte-level BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(t) for t, i in vocab.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.merges = {}
        parts = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank
            parts.setdefault(vocab[left + right], (vocab[left], vocab[right], rank))
        self.parts = parts
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special:
                text = raw(token)
                self.automaton.add_word(text.decode("latin-1"), (i, len(text)))
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT)
        self.stops = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        #: Words whose ids with a space before them don't depend on what is next to them.
        self.words: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one border of a token while it is built,
        each with the rank of the merge that takes it in."""
        if (token, side) not in self.edges:
            pieces, taken, at = [], NEVER, token
            while True:
                pieces.append((at, taken))
                if at not in self.parts:
                    break
                taken = self.parts[at][2]
                at = self.parts[at][side]
            self.edges[token, side] = pieces
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """True if merging the bytes of both tokens gives these two tokens."""
        known = self.fits.get((left, right))
        if known is None:
            known = True
            for x, x_taken in self.edge(left, 1):
                for y, y_taken in self.edge(right, 0):
                    rank = self.merges.get((x, y), NEVER)
                    # Equal pairs merge from the left: a tie goes to the left token's own merge.
                    if rank < x_taken and rank <= y_taken and rank != NEVER:
                        known = False
            if len(self.fits) > MEMO_ENTRIES:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def keep(self, memo: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(text) <= LONGEST_KEPT:
            if len(memo) > MEMO_ENTRIES:
                memo.clear()
            memo[text] = ids
        return ids

    def merged(self, piece: str) -> bytes:
        """Encode one piece of the split."""
        text = piece.encode()
        last, size_of = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        done, fits = 0, self.fits
        for end, (token, size) in self.automaton.iter(text.decode("latin-1")):
            end += 1
            if end == done:
                continue
            before = last[end - size]
            if size != end:
                if before < 0:
                    continue
                fit = fits.get((before, token))
                if not (self.compatible(before, token) if fit is None else fit):
                    continue
            last[end], size_of[end], done = token, size, end
        ids, at = array("I"), len(text)
        while at:
            ids.append(last[at])
            at -= size_of[at]
        ids.reverse()
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def piece_ids(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        return self.keep(self.pieces, piece, self.merged(piece)) if known is None else known

    def plain_ids(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids, self.split.findall(text)))

    def word_ids(self, word: str) -> bytes | None:
        """Ids of a word with the space before it; None if the word is empty or
        has white space at an end, where the split depends on what is next to it."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self.keep(self.words, word, self.merged(" " + word) if word.isalpha() else self.plain_ids(" " + word))

    def ordinary(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of text without special tokens."""
        first, *rest = text.split(" ")
        out, known = [b""], self.words.get
        for word in rest:
            ids = known(word) or self.word_ids(word)
            if ids is None:
                return self.plain_ids(text)
            out.append(ids)
        if first[-1:].isspace() or not first and rest:
            return self.plain_ids(text)
        out[0] = self.plain_ids(first)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        if not self.stops or not any(s in text for s in self.special):
            return self.ordinary(text)
        out, at = [], 0
        for m in self.stops.finditer(text):
            out += [self.ordinary(text[at:m.start()]), np.array([self.special[m[0]]], dtype="<u4").tobytes()]
            at = m.end()
        return b"".join([*out, self.ordinary(text[at:])])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def load_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Read a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ids, decoded) per document.

    ``ids`` holds the token ids as little-endian 32-bit integers, ``decoded``
    the text they decode to.  A null text is encoded as an empty one.
    """
    key = ("bpe", hashlib.sha256(definition.encode()).hexdigest())

    def make():
        bpe = worker_state(key, lambda: Bpe(definition))

        def apply(texts):
            ids = [bpe.encode(t or "") for t in texts]
            return ids, [bpe.decode(i) for i in ids]
        return apply
    return per_text(docs, make, "ids binary, decoded string", id_col, text_col)
