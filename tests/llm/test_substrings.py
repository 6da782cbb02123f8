import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import make_docs, with_ids

from tickerlens.llm import substrings
from tickerlens.llm.suffix_groups import suffix_array


def expected(rows, window):
    """Every window counted among all others."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[s:s + window] for _, t in texts for s in range(len(t) - window + 1))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - window + 1):
            if count[t[s:s + window]] > 1:
                gone[s:s + window] = [True] * window
        out.append((i, len(t), sum(gone), sum(g and not b for g, b in zip(gone, [False, *gone])), bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def found(docs, window):
    return sorted(((*r[:4], bytes(r[4])) for r in substrings.without_shared(docs, window).collect()), key=repr)


def test_suffix_array_is_sorted():
    draw = random.Random(1)
    for _ in range(3000):
        symbols = [draw.randint(1, draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(30))] + [0]
        assert suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def varied(draw):
    common = "".join(draw.choice("abcdé \n") for _ in range(600))
    rows = []
    for i in range(90):
        a, b = sorted(draw.sample(range(600), 2))
        text = common[a:b] if i % 3 else "".join(draw.choice("xyz") for _ in range(draw.randrange(200)))
        if i % 4 == 0:
            text = text[:50] + draw.choice("QRS") + text[50:]
        rows.append((i, text + draw.choice(["", "a" * 150, "ab" * 80, common[:draw.randrange(90)], "tail" * 3])))
    return rows


@pytest.mark.parametrize("limits", [{}, {"LEAD_TEXTS": 3, "ARRAY_TEXTS": 5, "STEP": 100, "CHUNK_BYTES": 1000}])
def test_same_as_counting_every_window(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(substrings, name, value)
    rows = varied(random.Random(4))
    want = expected(rows, 64)
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)
    assert found(with_ids(spark, rows), 64) == want


def test_odd_rows(spark, odd_docs, odd_rows):
    assert found(odd_docs, 100) == expected(odd_rows, 100)
    assert found(make_docs(spark, ["", None]), 100) == expected([(1, ""), (2, None)], 100)
    assert found(with_ids(spark, []), 100) == []
