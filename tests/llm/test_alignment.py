import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from corpus_rows import make_docs, with_ids
from tokenizers import Tokenizer

from tickerlens.llm import alignment
from tickerlens.llm.bpe import byte_letters
from tickerlens.llm.packing import load_ranks


def tokens(texts):
    """Per text, (id, end) of the tokens of both tokenizers."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.no_truncation()
    a.no_padding()
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in texts:
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (of_a, of_b)):
            of_a = of_b = []
        yield [[(i, sum(len(t) for _, t in side[:n + 1])) for n, (i, _) in enumerate(side)] for side in (of_a, of_b)]


def expected(texts):
    made, links = [], []
    for a, b in tokens(texts):
        ends = sorted({e for _, e in a} & {e for _, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, e in side if lo < e <= hi) for side in (a, b)) for lo, hi in zip([0, *ends], ends))
        links.append([(i, j) for i, e in a for j, f in b if e == f])
        made.append((len(a), len(b), len(ends), groups))
    count = Counter(pair for some in links for pair in some)
    best = {j: max(n for (_, k), n in count.items() if k == j) for _, j in count}
    return [(i, a, b, g, len(some), sum(count[p] == best[p[1]] for p in some), sum(count[p] for p in some), text)
            for i, ((a, b, g, text), some) in enumerate(zip(made, links), 1)]


def found(docs):
    rows = alignment.align(docs, load_ranks(), alignment.load_pieces()).collect()
    return sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows)


@pytest.mark.parametrize("piece", [3, 1 << 16])
def test_same_as_comparing_all_ends(piece):
    draw = np.random.default_rng(1)
    for _ in range(100):
        a, b = (np.unique(draw.integers(1, 60, draw.integers(1, 40))) for _ in range(2))
        a, b = np.append(a, 60), np.append(b, 60)
        left, right, together = alignment.overlaps(a, b, piece)
        spans = [list(zip([0, *e], e)) for e in (a.tolist(), b.tolist())]
        want = [(i, j, x[1] == y[1]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
        assert list(zip(left.tolist(), right.tolist(), together.tolist())) == want


def test_groups_and_counts(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 50)
    draw = random.Random(3)
    texts = ["".join(draw.choice("aeiou tnrs\n  .,'012ABé中🙂\t -") for _ in range(draw.randrange(120))) for _ in range(60)]
    texts += ["the first of the words", "a <|endoftext|> b <s> <0x41>", "a ▁ b", "\x00", *(t for _, t in odd_rows if len(t or "") < 1000)]
    assert found(make_docs(spark, texts)) == expected(texts)
    assert found(with_ids(spark, [])) == []
    assert found(with_ids(spark, [(1, None)])) == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_very_long_text(spark):
    text = " " * 2_000_000 + "end"
    (row,) = alignment.align(make_docs(spark, [text]), load_ranks(), alignment.load_pieces()).collect()
    assert row.n_overlaps == row.n_a + row.n_b - row.n_groups and row.groups.count(";") == row.n_groups - 1
