"""Word n-gram language model with deleted interpolation.

The probability of a word mixes its relative frequencies after the two words
before it, after the one word before it and in all texts, and a share for
unseen words.  The weights depend on how often the two words before it were
seen together, or else the last one alone, and are learned by
expectation-maximisation on held-out counts: each chunk of the training texts
is held out in turn, and its tokens are judged by the counts of all other
chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.corpus_counts import WordHasher, chunks_of, dealt, in_order, mixed, packed, text_slices, totals, unpacked, written

ship_by_value(__name__)

END = 0x5851F42D4C957F2D
#: Bytes of text in a chunk: a task holds all n-grams of one.
CHUNK_BYTES = 3 << 20
#: Pairs and triples are told apart by the upper 48 bits of their hashes, words by all 64.
#: Of a billion different ones, one in 280,000 thereby shares its count with another.
NARROW = ~np.uint64(0xFFFF)
#: Context frequencies fall into buckets by powers of two, and frequencies are
#: taken in half powers of two when weights are learned.
BUCKETS, LEVELS = 40, 80
#: Weights before learning, of triples, pairs, single words and unseen words: for contexts of one word, and of two.
START = np.repeat([[0, 0.4, 0.4, 0.2], [0.3, 0.3, 0.3, 0.1]], BUCKETS, axis=0)


def bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1.0)), BUCKETS - 1).astype(np.int64)


def context_class(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Row of the weights for contexts whose last word and last two words were seen so often."""
    return np.where(two > 0, BUCKETS + bucket(two), bucket(one))


def contexts(lower: np.ndarray, higher: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often the words before every token were seen, from the counts of the n-grams that end there.

    Before a text's first word stand only ends, which are as frequent as texts.
    """
    before = np.roll(higher, 1)
    before[starts] = lower[ends]
    return before


def level(share: np.ndarray) -> np.ndarray:
    """0 for none; above that, a higher level for a smaller share."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.clip(np.rint(-2 * np.log2(share)), 0, LEVELS - 2) + 1, 0).astype(np.int64)


@dataclass(frozen=True)
class Mixture:
    """Weights (context class, 4) of triples, pairs, single words and unseen words; tokens and distinct words learned from."""

    weights: np.ndarray
    tokens: int
    kinds: int

    def score(self, single: np.ndarray, pair: np.ndarray, triple: np.ndarray) -> float:
        """Log10 probability of a text from the counts of its tokens, pairs and triples."""
        one, two = (contexts(single, n, [0], [-1]) for n in (single, pair))
        weights = self.weights[context_class(one, two)]
        p = (weights[:, 0] * triple / np.maximum(two, 1) + weights[:, 1] * pair / np.maximum(one, 1)
             + weights[:, 2] * single / max(self.tokens, 1) + weights[:, 3] / (self.kinds + 1))
        return float(np.log10(p).sum())

    def base(self, single: np.ndarray) -> float:
        """Log10 probability of a text if one is added to the count of every word."""
        return float(np.log10((single + 1) / (self.tokens + self.kinds + 1)).sum())


def learned_weights(cells: np.ndarray, tokens: int, kinds: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation over held-out tokens, given as rows (cell, number of tokens)."""
    weights = START
    if not len(cells):
        return weights
    cell, n = cells[:, 0], cells[:, 1].astype(float)
    of, triple, pair, single = cell // LEVELS ** 3, cell // LEVELS ** 2 % LEVELS, cell // LEVELS % LEVELS, cell % LEVELS
    share = lambda x: np.where(x > 0, 2.0 ** (-(x - 1) / 2), 0)
    p = np.stack([share(triple), share(pair), 2.0 ** (single - 1) / max(tokens, 1) * (single > 0), np.full(len(n), 1 / (kinds + 1))], axis=1)
    for _ in range(rounds):
        part = weights[of] * p
        part *= (n / part.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(of, weights=part[:, i], minlength=len(START)) for i in range(4)], axis=1)
        # One token's worth of the starting weights keeps rare buckets defined and every weight above zero.
        weights = (sums + START) / (sums.sum(axis=1, keepdims=True) + 1)
    return weights


def token_counts(docs: DataFrame, training: Column, id_col: str, text_col: str) -> DataFrame:
    """Training counts of all tokens, pairs and triples of every text.

    One row (id, training, single, pair, triple, kinds) per text, and one row per chunk with
    only ``cells``: its held-out tokens by context class and relative frequencies.
    """
    parts = chunks_of(docs, text_col, CHUNK_BYTES)
    chunks = dealt(docs, id_col, text_col, parts).withColumn("training", F.coalesce(training, F.lit(False)))

    def grams(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, text borders, and hashes of the tokens, pairs and triples of some texts."""
        hasher = WordHasher()
        join = lambda before, tokens: mixed(mixed(before) + tokens)
        ends = np.full(1, END, dtype=np.uint64)
        for first, texts in text_slices(rows["text"], lower=True):
            words, offsets = hasher.words(texts)
            tokens = np.insert(words, offsets[1:], np.uint64(END))
            at = offsets + np.arange(len(offsets))
            pairs = join(np.concatenate([ends, tokens[:-1]]), tokens)
            before = np.roll(pairs, 1)
            before[at[:-1]] = join(ends, ends)
            yield first, at, tokens, pairs & NARROW, join(before, tokens) & NARROW

    def counted(rows: pa.Table) -> tuple[list, list]:
        """First rows and text borders; and for words, pairs and triples each the number of every one's
        hash, the distinct hashes, and how often the chunk's training texts hold them."""
        known = rows["training"].to_numpy()
        borders, used, every, made = [], [], [[] for _ in range(3)], []
        for first, at, *hashes in grams(rows):
            borders.append((first, at))
            used.append(np.repeat(known[first:first + len(at) - 1], np.diff(at)))
            for held, some in zip(every, hashes):
                held.append(some)
        used = np.concatenate(used)
        for held in every:
            hashes, kind = np.unique(np.concatenate(held), return_inverse=True)
            held.clear()
            made.append((kind.astype(np.int32), hashes, np.bincount(kind[used], minlength=len(hashes))))
        return borders, made

    def tally(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, made = counted(rows)
        hashes, own = (np.concatenate([m[i] for m in made]) for i in (1, 2))
        order = np.argsort(hashes, kind="stable")
        return hashes[order], own[order]

    known = totals(chunks, tally, parts)
    fields = "id long, training boolean, single binary, pair binary, triple binary, kinds double, cells array<struct<cell: long, n: long>>"
    cell_type = pa.list_(pa.struct([("cell", pa.int64()), ("n", pa.int64())]))

    def look_up(rows: pa.Table, sums: pa.Table) -> pa.Table:
        borders, made = counted(rows)
        total = in_order(sums)
        asked = np.empty_like(total)
        asked[np.argsort(np.concatenate([hashes for _, hashes, _ in made]), kind="stable")] = total
        found = np.split(asked, np.cumsum([len(hashes) for _, hashes, _ in made])[:-1])
        rest = [total - own for total, (_, _, own) in zip(found, made)]
        training = rows["training"].to_numpy()
        singles, pairs, triples, kinds, cells = [], [], [], [], [np.zeros(0, dtype=np.int64)]
        lo = 0
        for first, at in borders:
            place = [kind[lo:lo + at[-1]] for kind, _, _ in made]
            lo += at[-1]
            single, pair, triple = (total[p] for total, p in zip(found, place))
            alone, after, third = (total[p] for total, p in zip(rest, place))
            one, two = (contexts(alone, n, at[:-1], at[1:] - 1) for n in (alone, after))
            held = np.repeat(training[first:first + len(at) - 1], np.diff(at))
            cell = context_class(one, two) * LEVELS + level(third / np.maximum(two, 1))
            cell = (cell * LEVELS + level(after / np.maximum(one, 1))) * LEVELS
            cell += np.where(alone > 0, np.minimum(np.rint(np.log2(np.maximum(alone, 1))), LEVELS - 2) + 1, 0).astype(np.int64)
            cells.append(cell[held])
            share = 1 / np.maximum(single, 1) * held
            for a, b in zip(at, at[1:]):
                singles.append(packed(single[a:b]))
                pairs.append(packed(pair[a:b]))
                triples.append(packed(triple[a:b]))
                kinds.append(float(share[a:b].sum()))
        some = np.unique(np.concatenate(cells), return_counts=True)
        cells = pa.array([None] * len(singles) + [[{"cell": c, "n": n} for c, n in zip(*(x.tolist() for x in some))]], cell_type)
        more = lambda values, kind: pa.array([*values, None], kind)
        return pa.table({"id": more(rows["id"].to_pylist(), pa.int64()), "training": more(training, pa.bool_()), "single": more(singles, pa.binary()),
                         "pair": more(pairs, pa.binary()), "triple": more(triples, pa.binary()), "kinds": more(kinds, pa.float64()), "cells": cells})

    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(look_up, fields)


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model learned from the texts that ``training`` selects.

    ``training`` is a condition on the column ``id``, the id as a long; null counts as
    false.  A-Z are lower-cased, ASCII white space parts words, and an end
    follows each text's last word.  Returns one row per input row: the id,
    ``training``, ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``train_tokens``, ``base_score`` (add-one single-word model) and ``score``,
    both log10 probabilities.  Null texts are scored as empty ones.
    """
    counts = written(token_counts(docs, training, id_col, text_col))
    texts = counts.where("single is not null")
    # Each distinct training word adds its share 1 / count once per token, so the shares sum to the number of words.
    tokens, kinds = texts.where("training").agg(F.sum(F.octet_length("single") / 8), F.sum("kinds")).first()
    tokens, kinds = round(tokens or 0), round(kinds or 0)
    # Cells are combinations of a context class and three levels, so their number is bounded, whatever the corpus.
    cells = (counts.where("cells is not null").select(F.inline("cells")).groupBy("cell").agg(F.sum("n").alias("n")).toPandas().to_numpy())
    model = Mixture(learned_weights(cells, tokens, kinds), tokens, kinds)
    fields = f"`{id_col}` long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [id_col, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for counts in zip(*batch.columns[2:]):
                single, pair, triple = (unpacked(c.as_py()).astype(np.int64) for c in counts)
                rows.append((len(single), int((single > 0).sum()), tokens, model.base(single), model.score(single, pair, triple)))
            made = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=names)

    return texts.select("id", "training", "single", "pair", "triple").mapInArrow(judge, fields)
