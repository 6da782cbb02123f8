import numpy as np

from tickerlens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, uid string, key string, copies int"


def test_same_as_comparing_all_pairs(spark):
    draw = np.random.default_rng(3)
    values = []
    for centre in draw.standard_normal((30, 32)):
        values += [(centre + draw.standard_normal(32) * s).astype(np.float32).tolist() for s in (0, 0.05, 0.1, 0.15, 0.2)]
    rows = [(i, v, i % 2 if i % 7 else None, "u", "k", 1) for i, v in enumerate(values)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, values[1], values[1]]
    rows += [(1000 + i, v, 1, "u", "k", 1) for i, v in enumerate(odd)]
    usable = [bool(v) and None not in v and np.isfinite(v).all() and any(v) and g is not None for _, v, g, *_ in rows]
    unit = [np.array(v, float) / np.linalg.norm(v) if u else None for (_, v, *_), u in zip(rows, usable)]
    near = {a: {b for b in range(len(rows)) if a != b and usable[a] and usable[b] and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98}
            for a in range(len(rows))}
    want = []
    for a in range(len(rows)):
        reached, queue = {a}, [a]
        while queue:
            new = near[queue.pop()] - reached
            reached |= new
            queue += new
        least = min(rows[b][0] for b in reached)
        want.append((rows[a][0], len(near[a]), least, least == rows[a][0]))
    got = vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
