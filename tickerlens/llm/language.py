"""Language of texts by prediction by partial matching (PPM).

One context tree per language counts which byte follows the last three, two,
one and no bytes.  A byte not seen after a context costs an escape to the next
shorter one, where the bytes already ruled out are excluded, so the code
lengths are those of a real code.  After training the statistics are frozen;
the language with the shortest code for the whole text wins.  Bytes are taken
as 32 classes, which bounds a tree at 32^4 counts and lets tasks look up code
lengths in a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import per_text

ship_by_value(__name__)

UNDETERMINED = "und"
CLASSES, ORDER = 32, 3
GRAMS = CLASSES ** (ORDER + 1)
SLICE = 1 << 19
LETTER = re.compile(r"[^\W\d_]")
#: Class of each byte: a-z (in either case) 1 to 26, other ASCII 0, the first
#: byte of a longer character 27, its other bytes 28 to 31 by their last bits,
#: which upper and lower case of Latin letters share.
BYTE_CLASS = bytes(ord(chr(b).lower()) - 96 if b < 128 and chr(b).isalpha() else 0 if b < 128 else 27 if b >= 192 else 28 + b % 4
                   for b in range(256))


def gram_slices(text: str) -> Iterator[np.ndarray]:
    """Every byte with the three before it as one number, in slices of bounded size."""
    data = bytes(ORDER) + text.encode().translate(BYTE_CLASS)
    for lo in range(0, len(data) - ORDER, SLICE):
        s = np.frombuffer(data, dtype=np.uint8, offset=lo, count=min(SLICE + ORDER, len(data) - lo)).astype(np.int32)
        out = s[:-ORDER]
        for i in range(1, ORDER + 1):
            out = out * CLASSES + s[i:len(s) - ORDER + i]
        yield out


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each byte class after each context of three, from the counts of all such grams."""
    lower = np.full((1, CLASSES), 1 / CLASSES)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, CLASSES ** order, CLASSES).sum(axis=0).astype(float)
        lower = np.tile(lower, (len(seen) // len(lower), 1))
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        unseen = np.where(seen > 0, 0, lower)
        escape = np.where(kinds < CLASSES, kinds, 0)
        shares = unseen / np.maximum(unseen.sum(axis=1, keepdims=True), 1e-300)
        lower = np.where(total > 0, (seen + escape * shares) / np.maximum(total + escape, 1), lower)
    return -np.log2(lower).ravel()


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Code length table of each language, from all texts with a language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, np.zeros(GRAMS, dtype=np.int64))
                held = waiting.setdefault(lang, [])
                for grams in gram_slices(text):
                    held.append(grams)
                    if sum(map(len, held)) > SLICE:
                        own += np.bincount(np.concatenate(held), minlength=GRAMS)
                        held.clear()
            for lang, held in waiting.items():
                if held:
                    counts[lang] += np.bincount(np.concatenate(held), minlength=GRAMS)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(own[some])], names=["lang", "gram", "n"])

    # At most 32^4 grams for each language reach the driver.
    rows = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    tables = {}
    for lang, own in sorted(rows.groupby("lang")):
        counts = np.bincount(own["gram"], weights=own["n"], minlength=GRAMS)
        tables[lang] = code_lengths(counts).astype(np.float32)
    return tables


def predict(docs: DataFrame, tables: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, lang_pred, score) per document.

    ``score`` is the language's share of the probability that all trees give
    the text.  A null text, or one without letters, is ``und`` with score 0.
    """
    langs = list(tables)
    sent = docs.sparkSession.sparkContext.broadcast(np.stack([*tables.values()], axis=1) if langs else None)

    def make():
        table = sent.value

        def one(text: str | None) -> tuple[str, float]:
            if not langs or not text or not LETTER.search(text):
                return UNDETERMINED, 0.0
            bits = sum(table[grams].sum(axis=0, dtype=np.float64) for grams in gram_slices(text))
            best = int(bits.argmin())
            return langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return lambda texts: list(zip(*map(one, texts))) if texts else [[], []]
    return per_text(docs, make, "lang_pred string, score double", id_col, text_col)
