"""Greedy tiling of benchmark items against a plain version, and items that share a phrase."""

from __future__ import annotations

import random
import time

import pytest

from tickerlens.llm.decontamination import Items


def plain_tiling(text: list[str], item: list[str], least: int) -> int:
    """How many words of ``item`` end up marked: always take the longest common run of free words, the first of equals."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and free_text[i + n] and free_item[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return free_item.count(False)
        free_text[i:i + n] = free_item[j:j + n] = [False] * n


def test_marked_words_equal_plain_tiling():
    draw = random.Random(4)
    found = 0
    for _ in range(400):
        items = [draw.choices("abcdefg", k=draw.randint(0, 12)) for _ in range(4)]
        text = draw.choices("abcdefgz", k=draw.randint(0, 30)) + draw.choice(items)[::draw.choice([1, -1])]
        share = draw.choice([0.1, 0.5, 0.8, 1.0])
        want = {}
        for key, item in enumerate(items):
            marked = plain_tiling(text, item, min(3, len(item))) if item else 0
            if marked and marked >= share * len(item):
                want[key] = marked
        got = {key: marked for key, marked, *_ in Items(3, [(k, " ".join(v)) for k, v in enumerate(items)]).tiles(" ".join(text), share)}
        assert got == want
        found += len(want)
    assert found > 100


def test_a_phrase_shared_by_thousands_of_items_costs_little():
    index = Items(5, [(i, f"Which of the following is {' '.join(f'w{i}n{k}' for k in range(8))}?") for i in range(4000)])
    text = "which of the following is what? " * 500 + " ".join(f"w7n{k}" for k in range(8))
    began = time.perf_counter()
    found = list(index.tiles(text, 0.5))
    assert time.perf_counter() - began < 2
    assert found == [(7, 13, 13, 8)]


@pytest.mark.parametrize("text", [None, "", "two"])
def test_texts_without_a_seed(text):
    assert list(Items(5, [(1, "two words"), (2, None), (3, "")]).tiles(text, 0.5)) == []
