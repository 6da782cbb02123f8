import math
import random
import re
from collections import Counter

import numpy as np
from corpus_rows import make_docs, with_ids
from pyspark.sql import functions as F

from tickerlens.llm import ngram
from tickerlens.llm.corpus_counts import unpacked


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def check_counts(rows, found, trained):
    seen = Counter(t for i, text in rows if trained(i) for t in tokens(text))
    n, kinds = sum(seen.values()), len(seen)
    want = [(i, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), n, round(sum(math.log10((seen[w] + 1) / (n + kinds + 1)) for w in tokens(t)), 4))
            for i, t in rows]
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_odd_rows(odd_docs, odd_rows):
    found = ngram.score(odd_docs, F.col("id") != 5).collect()
    check_counts(odd_rows, found, lambda i: i is not None and i != 5)


def test_word_order_helps_on_held_out_texts(spark):
    draw = random.Random(1)
    follow = {w: draw.sample(range(50), 3) for w in range(50)}

    def text():
        words = [draw.randrange(50)]
        while len(words) < 60:
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    texts = [text() for _ in range(200)]
    found = ngram.score(make_docs(spark, texts), F.col("id") % 4 != 0).collect()
    check_counts(list(enumerate(texts, 1)), found, lambda i: i % 4 != 0)
    held = [r for r in found if not r.training]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_two_words_before_help_on_held_out_texts(spark):
    draw = random.Random(2)

    def text():
        words = [draw.randrange(11), draw.randrange(11)]
        while len(words) < 60:  # one word before says nothing about the next, two say nearly all
            words.append(draw.randrange(11) if draw.random() < 0.1 else sum(words[-2:]) % 11)
        return " ".join(f"w{w}" for w in words)

    held = [r for r in ngram.score(make_docs(spark, [text() for _ in range(200)]), F.col("id") % 4 != 0).collect() if not r.training]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_counts_of_pairs_and_triples(spark, odd_rows):
    seen = [Counter() for _ in range(3)]

    def grams(text):
        words = [None, None, *tokens(text)]
        return [[tuple(words[i - n:i + 1]) for i in range(2, len(words))] for n in range(3)]

    rows = [*odd_rows, *((i, f"begin passage{i % 3} rare{i} passage1 passage2 {i % 5}") for i in range(10, 60))]
    for i, text in rows:
        for counter, some in zip(seen, grams(text)):
            counter.update(some if i is not None and i % 4 else [])
    found = ngram.token_counts(with_ids(spark, rows), F.col("id") % 4 != 0, "doc_id", "text").where("single is not null").collect()
    got = [(r.id, *(unpacked(r[c]).tolist() for c in ("single", "pair", "triple"))) for r in found]
    want = [(i, *([c[g] for g in some] for c, some in zip(seen, grams(text)))) for i, text in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_mixture_sums_to_one():
    weights = ngram.learned_weights(np.array([[ngram.LEVELS * 5 + 3, 10], [ngram.LEVELS ** 2 * 2 + 7, 4]]), 100, 10)
    assert abs(weights.sum(axis=1) - 1).max() < 1e-9


def test_empty_table(spark):
    assert ngram.score(with_ids(spark, []), F.lit(True)).collect() == []
