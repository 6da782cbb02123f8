import os
import random

import numpy as np
from corpus_rows import make_docs, with_ids
from tokenizers import Tokenizer

from tickerlens.llm import bpe, packing


def test_ids_and_text_as_the_tokenizers_library(spark, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    draw = random.Random(5)
    alphabet = "aeiou tnrs\n  .,'012ABé中🙂\t -"
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randrange(200))) for _ in range(300)]
    texts += ["a <|endoftext|> b", "x" * 5000, "don't we'll  \n\n  two"] + [t for _, t in odd_rows]
    made = bpe.encode_documents(make_docs(spark, texts), bpe.load_definition())
    for r in made.collect():
        ids = library.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(with_ids(spark, []), bpe.load_definition()).collect() == []


def test_ids_do_not_depend_on_earlier_texts():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = bpe.Bpe(bpe.load_definition())
    draw = random.Random(9)
    texts = ["x \xa0", "a \xa0 \xa0"] + ["".join(draw.choice("ab1  \xa0\n\t\u2003.") for _ in range(draw.randrange(14))) for _ in range(40_000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_packed(spark):
    texts = [" " * 2_000_000 + "end", "\n" * 2_000_000]
    rows = packing.pack(make_docs(spark, texts), packing.load_ranks(), end_id=50256, length=1 << 16).collect()
    held = sum(r.cu_seqlens[-1] for r in rows)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert held == sum(len(library.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    assert packing.pack(with_ids(spark, []), packing.load_ranks(), end_id=50256).collect() == []


def test_packed_sequences_hold_every_token_once(spark, odd_docs, odd_rows):
    ranks, length = packing.load_ranks(), 64
    encoder = packing.encoding(ranks)
    pieces = []
    for r in packing.pack(odd_docs, ranks, end_id=50256, length=length).collect():
        ids, places = np.frombuffer(r.input_ids, "<i4"), np.frombuffer(r.position_ids, "<i4")
        assert len(ids) == len(places) == length and (ids[r.cu_seqlens[-1]:] == 50256).all()
        for doc, at, lo, hi in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert places[lo:hi].tolist() == list(range(hi - lo))
            pieces.append((doc, at, ids[lo:hi].tolist()))
    want = []
    for doc, text in odd_rows:
        ids = encoder.encode_ordinary(text or "") + [50256]
        want += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
    assert sorted(pieces, key=repr) == sorted(want, key=repr)


def test_packing_takes_the_tightest_room():
    draw = random.Random(6)
    sizes = [draw.randint(1, 50) for _ in range(400)]
    packed = packing.best_fit_decreasing(sizes, 50)
    assert sorted(i for p in packed for i in p) == list(range(400))
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in room if r >= size]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 50) - size)
    assert sorted(50 - sum(sizes[i] for i in p) for p in packed) == sorted(room)
