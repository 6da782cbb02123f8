"""Suffix arrays in linear time by grouping suffixes.

First, suffixes are grouped by their Lyndon prefix, the longest prefix that is
smaller than all its own ends.  Groups are processed from the greatest down.
Each member points to the nearest suffix before it that is smaller; a suffix
that is pointed to takes the member's prefix into its own and so moves into a
greater group.  Then the suffixes are emitted in order: one that has got its
place gives the next place of their groups to the suffixes whose Lyndon prefix
ends where it starts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from tickerlens._shipping import ship_by_value

ship_by_value(__name__)


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For every suffix, the first place of its group, and the nearest smaller suffix before it (-1 for none)."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    fresh = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1))
    starts = np.repeat(fresh, np.diff(fresh, append=n))
    group, place = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    group[by_symbol], place[by_symbol] = starts, np.arange(n)
    size = np.bincount(starts, minlength=n + 1).tolist()
    order, group, place = by_symbol.tolist(), group.tolist(), place.tolist()
    smaller = [-1] * n

    def raise_up(some: list[int]) -> None:
        """Move suffixes to new groups, each right behind the group that it comes from."""
        for p in some:
            g = group[p]
            size[g] -= 1
            last, at = g + size[g], place[p]
            other = order[last]
            order[at], place[other], order[last], place[p] = other, at, p, last
        new = [group[p] + size[group[p]] for p in some]
        for p, g in zip(some, new):
            group[p] = g
            size[g] += 1

    end = n
    while end:
        start = group[order[end - 1]]
        members = sorted(order[start:end]) if end - start > 1 else order[start:end]
        end = start
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
        if len(members) == 1:
            if p >= 0:
                raise_up([p])
            continue
        times: dict[int, list[int]] = {}
        for p, k in Counter(smaller[s] for s in members).items():
            if p >= 0:
                times.setdefault(k, []).append(p)
        for k in sorted(times, reverse=True):  # the more often a prefix is taken in, the greater the suffix
            raise_up(times[k])
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; the last symbol must be smaller than all others, none below 0."""
    n = len(symbols)
    group, smaller = lyndon_groups(symbols)
    free = list(range(n))  # the next free place of the group that starts here
    out, placed = [0] * n, bytearray(n)
    out[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            placed[s] = 1
            s = smaller[s]
    return np.array(out, dtype=np.int64)
