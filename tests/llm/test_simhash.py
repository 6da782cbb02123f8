import random

import xxhash
from corpus_rows import make_docs, with_ids

from tickerlens.llm import simhash


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def grouped(rows):
    """Fingerprint and group of every row, from all pairs."""
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    return prints, group


def expected(rows):
    prints, group = grouped(rows)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group)), key=repr)


def found(docs):
    return sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=repr)


def test_same_as_comparing_all_pairs(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(25):
        words = [f"w{draw.randrange(500)}" for _ in range(120)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(120)] = "changed"
    assert found(make_docs(spark, texts)) == expected(list(enumerate(texts, 1)))


def test_odd_rows(odd_docs, odd_rows):
    assert found(odd_docs) == expected(odd_rows)
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {}
    for (i, _), group in zip(odd_rows, grouped(odd_rows)[1]):
        groups[group] = min(groups.get(group, (True, None)), (i is None, i))
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == sorted(groups.values())


def test_one_of_copies_stays_without_ids(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(None, long), (None, long), (None, "another text of few words"), (3, "one text under this id"), (3, "quite another story told here")]
    assert sorted(r.text for r in simhash.one_per_group(with_ids(spark, rows)).collect()) == sorted({t for _, t in rows})
    assert [r.doc_id for r in simhash.one_per_group(with_ids(spark, [*rows[:2], (8, long + " tail")])).collect()] == [8]


def test_empty_table(spark):
    assert found(with_ids(spark, [])) == []
