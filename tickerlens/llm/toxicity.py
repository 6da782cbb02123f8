"""Toxicity from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters in lower case, look-alike letters of other
scripts and digits used as letters replaced, everything else a space.  The
lexicon holds word beginnings with weights; an Aho-Corasick automaton finds
them, the longest at each word counts, and entries of weight zero are the
exceptions that keep harmless words and phrases from counting.  The weights
found, per word of the text, give the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import checkpointed, per_text

ship_by_value(__name__)

#: Digits and signs written for letters.
SUBSTITUTED = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKE = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
SHORTEST, LONGEST = 3, 10
#: Phrases in which an entry of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "sore loser", "disgusting smell")


class Folding(dict):
    """Translation table that folds each character when it is first seen."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(LOOK_ALIKE.get(c, SUBSTITUTED.get(c, c)) for c in char)
        self[code] = out = folded if folded.isalpha() else " "
        return out


def fold(text: str, table: Folding) -> str:
    return f" {text.translate(table)} "


@dataclass(frozen=True)
class Model:
    """Lexicon entries (folded, each after a space) with weights, and the curve
    from weight per word to a score."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            found.add_word(entry, (len(entry), weight))
        if self.lexicon:
            found.make_automaton()
        return found if self.lexicon else None


def measure(text: str | None, automaton: ahocorasick.Automaton | None, table: Folding) -> tuple[float, float]:
    """Lexicon weight per word, and in all, both damped."""
    folded = fold(text or "", table)
    best: dict[int, float] = {}
    if automaton:
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight:
                best[start] = weight
            else:  # an exception also covers the entries inside of it
                while best and next(reversed(best)) >= start:
                    best.popitem()
    total = sum(best.values())
    return total / (len(folded) / 6 + 5), float(np.log1p(total))


def score(values: np.ndarray, curve: tuple[float, float, float]) -> np.ndarray:
    """Logistic curve over the damped share and sum of lexicon weights."""
    z = curve[0] + curve[1] * np.log1p(100 * values[:, 0]) + curve[2] * values[:, 1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (),
            score_col: str = "toxicity") -> DataFrame:
    """One row (id, kept columns, score) per document, from 0 to 1.  Null texts score as empty ones."""
    def make():
        automaton, table = model.automaton(), Folding()

        def apply(texts):
            values = np.array([measure(t, automaton, table) for t in texts]).reshape(-1, 2)
            return [score(values, model.curve)]
        return apply
    return per_text(docs, make, f"`{score_col}` double", id_col, text_col, keep)


def without_toxic(docs: DataFrame, model: Model, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that score below the threshold, all columns unchanged."""
    score_col = "_toxicity" + "_" * max(map(len, docs.columns))  # longer than, so unlike, any other name
    others = tuple(c for c in docs.columns if c != id_col)
    return predict(docs, model, id_col, text_col, others, score_col).where(F.col(score_col) < threshold).select(docs.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Column, per_class: int, label: str, id_col: str, text_col: str) -> DataFrame:
    """Texts (text, label, weight) of at most ``per_class`` ids of each class.

    An id with several labels has the highest one.  ``weight`` makes up for
    classes being drawn at different rates.
    """
    known = checkpointed(labels.where(training & F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).cast("int").alias("_label")))
    totals = dict(known.groupBy("_label").count().collect())
    drawn = [known.where(F.col("_label") == c).withColumn("_weight", F.lit(max(1.0, n / per_class)))
             .orderBy(F.xxhash64(id_col), id_col).limit(per_class) for c, n in totals.items()]
    if not drawn:
        return docs.select(F.col(text_col).alias("text"), F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    ids = checkpointed(reduce(DataFrame.unionAll, drawn))
    # At most two times per_class ids, so they can go to every task.
    return checkpointed(docs.select(id_col, text_col).join(F.broadcast(ids), id_col)
                        .select(F.col(text_col).alias("text"), F.col("_label").alias("label"), F.col("_weight").alias("weight"))
                        .dropDuplicates(["text"]))


def beginnings(sample: DataFrame) -> DataFrame:
    """(stem, toxic, clean): in how many sampled texts of each class a word begins so."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = Folding(), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(fold(text or "", table).split())
                counts[label].update({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)})
        stems = sorted(counts[1])
        for lo in range(0, len(stems), 100_000):
            part = stems[lo:lo + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([counts[1][s] for s in part], pa.int64()),
                                              pa.array([0] * len(part), pa.int64())], names=["stem", "toxic", "clean"])
        stems = sorted(counts[0])
        for lo in range(0, len(stems), 100_000):
            part = stems[lo:lo + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([0] * len(part), pa.int64()),
                                              pa.array([counts[0][s] for s in part], pa.int64())], names=["stem", "toxic", "clean"])

    found = sample.select("text", "label").mapInArrow(run, "stem string, toxic long, clean long")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on the two measures by Newton steps."""
    x = np.column_stack([np.ones(len(values)), np.log1p(100 * values[:, 0]), values[:, 1]])
    b = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        b += np.linalg.solve(curvature, x.T @ (weights * (labels - p)) - 0.1 * b)
    return tuple(float(v) for v in b)


def fit(docs: DataFrame, labels: DataFrame, training: Column, per_class: int = 3000, min_texts: int = 5, min_weight: float = 2.0,
        max_entries: int = 5000, exceptions: tuple[str, ...] = EXCEPTIONS, label: str = "toxic",
        id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn a model from the labelled ids that ``training`` (over ``id_col``) selects.

    At most ``per_class`` labelled ids of each class are used and at most
    ``max_entries`` entries are kept.  Without labelled texts of both classes
    the lexicon is empty and every text scores alike.
    """
    sample = labelled_sample(docs, labels, training, per_class, label, id_col, text_col)
    sizes = dict(sample.groupBy("label").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    weight = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    rows = (beginnings(sample).where(F.col("toxic") >= min_texts).withColumn("weight", weight).where(F.col("weight") >= min_weight)
            .orderBy(F.desc(F.col("toxic") * F.col("weight")), "stem").limit(max_entries).collect()) if n_toxic and n_clean else []
    toxic = {r.stem: r.toxic for r in rows}
    longer = {s[:-1] for s in toxic if toxic[s] >= 0.9 * toxic.get(s[:-1], 1e9)}  # a longer stem says the same
    lexicon = {f" {r.stem}": float(r.weight) for r in rows if r.stem not in longer}
    lexicon |= {fold(e, Folding()).rstrip(): 0.0 for e in exceptions}
    draft = Model(lexicon, (0.0, 0.0, 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, table = draft.automaton(), Folding()
        for batch in batches:
            values = np.array([measure(t, automaton, table) for t in batch.column(0).to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1]), batch.column(1).cast(pa.float64()), batch.column(2)],
                                             names=["a", "b", "label", "weight"])
    measured = np.array(sample.select("text", "label", "weight").mapInArrow(run, "a double, b double, label double, weight double").collect()).reshape(-1, 4)
    return Model(lexicon, fit_curve(measured[:, :2], measured[:, 2], measured[:, 3]))
