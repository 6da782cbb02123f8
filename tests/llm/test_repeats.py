import random
import re

import numpy as np
import pytest
from corpus_rows import PASSAGE, make_docs, with_ids

from tickerlens.llm import repeats
from tickerlens.llm.corpus_counts import WordHasher

LAST = 1 << 63


def expected(rows, window):
    """Every window looked up among all earlier ones."""
    docs = [(LAST if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or ""), i) for i, t in rows]
    first = {}
    for order, words, _ in docs:
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, (order, s)), (order, s))
    out = []
    for order, words, i in docs:
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < (order, s):
                gone[s:s + window] = [True] * window
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=repr)


def found(docs, window):
    return sorted((tuple(r) for r in repeats.without_repeats(docs, window).collect()), key=repr)


def test_same_as_looking_up_every_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_RUNS", 3)  # many copies of one lead are dealt into several groups
    monkeypatch.setattr(repeats, "TREE_RUNS", 5)
    draw = random.Random(4)
    common = [draw.choice("abcdefgh") for _ in range(60)]
    texts = []
    for _ in range(60):
        words = [draw.choice("abcdefgh") for _ in range(draw.randrange(40))]
        a = draw.randrange(50)
        texts.append(" ".join(words + common[a:a + draw.randrange(30)] + words[:12]))
    rows = list(enumerate(texts, 1))
    assert found(make_docs(spark, texts), 8) == expected(rows, 8)


@pytest.mark.parametrize("group_runs", [1000, 1])
def test_words_with_half_equal_hashes_differ(spark, monkeypatch, group_runs):
    monkeypatch.setattr(repeats, "GROUP_RUNS", group_runs)
    names = [f"word{i}" for i in range(400_000)]
    half = WordHasher().words([" ".join(names).encode()])[0].astype(np.uint32)
    order = np.argsort(half, kind="stable")
    same = np.flatnonzero(np.diff(half[order]) == 0)[0]
    texts = [f"{PASSAGE} {names[i]} {PASSAGE[::-1]}" for i in order[same:same + 2]]
    assert found(make_docs(spark, texts), 20) == expected(list(enumerate(texts, 1)), 20)


def test_odd_rows(spark, odd_docs, odd_rows):
    assert found(odd_docs, 20) == expected(odd_rows, 20)


def test_empty_table(spark):
    assert found(with_ids(spark, []), 20) == []
