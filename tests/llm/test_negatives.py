import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rows int, dim string"


def expected(rows, is_anchor):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
              if v and label is not None and None not in v and np.isfinite(v).all()}
    out = []
    for a, (own, vector) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, (label, v) in usable.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            hard = [(-s, i) for s, i, label in scored if label != own and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(hard[:3], 1)]
    return sorted(out)


def found(spark, rows, step):
    made = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % step == 0)
    return sorted(map(tuple, made.collect()))


@pytest.mark.parametrize("numbers", [(1 << 17, 1 << 20), (60, 500)])
def test_same_as_scoring_all_rows(spark, monkeypatch, numbers):
    monkeypatch.setattr(negatives, "ANCHOR_NUMBERS", numbers[0])
    monkeypatch.setattr(negatives, "ROW_NUMBERS", numbers[1])
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + draw.standard_normal(8) * 0.4).astype(np.float32).tolist(), int(draw.integers(3)), "x", 0, "y") for i in range(300)]
    rows += [(300 + i, rows[7 * i][1], i % 3, "x", 0, "y") for i in range(20)]  # equal vectors tie
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [0.0] * 8, [1.0] * 3, [1.0] * 3, [2.0] * 3]
    rows += [(400 + i, v, i % 2, "x", 0, "y") for i, v in enumerate(odd)] + [(500, rows[1][1], None, "x", 0, "y")]
    want = expected(rows, lambda i: i % 5 == 0)
    assert len(want) > 300
    assert found(spark, rows + rows[:30], 5) == want


def test_few_rows(spark):
    assert found(spark, [], 1) == []
    assert found(spark, [(1, [1.0, 2.0], 0, "x", 0, "y")], 1) == []
    rows = [(1, [1.0], 0, "x", 0, "y"), (2, [1.0], 0, "x", 0, "y"), (3, [0.7], 1, "x", 0, "y"), (4, [1e12], 0, "x", 0, "y")]
    assert found(spark, rows[:3], 1) == expected(rows[:3], lambda i: True)
    assert found(spark, rows, 2) == expected(rows, lambda i: i % 2 == 0)


def test_bounds_save_work():
    draw = np.random.default_rng(6)
    rows = negatives.Vectors(np.arange(4000), np.zeros(4000, int), draw.integers(-50, 50, (4000, 4)))
    anchors = rows.where(rows.ids % 10 == 0)
    scored = [len(some) for _, some, _ in negatives.rescored(anchors, rows, lambda at, low, high: high >= np.partition(low, -5)[-5])]
    assert len(scored) == 400 and sum(scored) < 0.5 * 400 * 4000
