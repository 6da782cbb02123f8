"""Strings of bytes that occur more than once in a corpus, removed everywhere.

Every window of bytes has a lead, its run of ``SEED`` bytes with the smallest
hash.  Equal windows have equal leads, so the texts around each lead that
occurs again are compared among themselves.  They are cut into blocks counted
from the lead, and a suffix array over the blocks brings together the places
that share all whole blocks of a window.  What a window has left at both ends,
less than a block each, is then compared for those places only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.corpus_counts import PLACE, chunks_of, dealt, in_order, mixed, text_slices, totals
from tickerlens.llm.repeats import ragged, whole_groups
from tickerlens.llm.suffix_groups import suffix_array

ship_by_value(__name__)

SEED = 32
#: Blocks that a window is as long as.
BLOCKS = 10
#: Bytes of text in a chunk, and windows whose leads are searched at a time.
CHUNK_BYTES, STEP = 1 << 23, 1 << 20
#: Texts of one lead that are compared in one task; windows of more frequent leads are told apart by their hashes.
LEAD_TEXTS = 20_000
#: Texts that one suffix array is built of, but for a lead with more.
ARRAY_TEXTS = 10_000


def leads(data: np.ndarray, borders: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of successive windows with one lead: the lead's hash and place, the first window's start, the number of windows.

    No window crosses the ``borders`` of texts.  Of equal hashes the first counts.
    """
    found = []
    for lo in range(0, len(data) - window + 1, STEP):
        part = data[lo:lo + STEP + window - 1]
        seeds, width, factor = part.astype(np.uint64) + np.uint64(1), 1, PLACE
        while width < SEED:  # from two halves each
            seeds = seeds[:-width] * np.uint64(factor) + seeds[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        seeds = mixed(seeds)
        # The upper bits of the hash, then the place: the smallest number names the lead.
        ranks = seeds >> np.uint64(24) << np.uint64(24) | np.arange(len(seeds), dtype=np.uint64)
        reach = window - SEED + 1
        rows = np.full((-(-len(ranks) // reach), reach), (1 << 64) - 1, dtype=np.uint64)
        rows.ravel()[:len(ranks)] = ranks
        before, after = np.minimum.accumulate(rows, axis=1).ravel(), np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - window + 1
        place = (np.minimum(after[:n], before[reach - 1:reach - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        crossing = np.zeros(n, dtype=bool)
        for border in borders[np.searchsorted(borders, lo, side="right"):np.searchsorted(borders, lo + len(part))]:
            crossing[max(0, border - window + 1 - lo):max(0, border - lo)] = True
        starts = np.flatnonzero(~crossing)
        first = np.flatnonzero(np.diff(place[starts], prepend=-1))
        at = place[starts[first]]
        found.append((seeds[at], at + lo, starts[first] + lo, np.diff(first, append=len(starts))))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def shared_windows(texts: list[bytes], lead: np.ndarray, window: int) -> np.ndarray:
    """First and last window of each text that another one holds too, or -1; the lead stands at ``lead`` in each.

    Texts are distinct, and all their windows hold the lead.
    """
    block = window // BLOCKS
    depth = (window - block + 1) // block
    rest = window - depth * block
    names: dict[bytes, int] = {}
    symbols, of, at = [], [], []
    for i, (text, x) in enumerate(zip(texts, lead.tolist())):
        for start in range(x % block, len(text) - block + 1, block):
            symbols.append(names.setdefault(text[start:start + block], len(names) + 2))
            of.append(i)
            at.append(start)
        symbols.append(1)
        of.append(i)
        at.append(len(text))
    order = suffix_array(np.array([*symbols, 0]))[1:]
    symbols, of, at = (np.array([*c, *[0] * depth]) for c in (symbols, of, at))
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    order = order[at[order] + depth * block <= sizes[of[order]]]
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for k in range(depth):
        same &= symbols[order[1:] + k] == symbols[order[:-1] + k]
    core = np.cumsum(np.concatenate([[True], ~same]))[:len(order)]
    several = np.bincount(core, minlength=1)[core] > 1
    order, core = order[several], core[several]
    of, at = of[order], at[order]
    data = np.frombuffer(b"".join(texts) + bytes(window), dtype=np.uint8)
    begin = (np.cumsum(sizes) - sizes)[of] + at
    grow = lambda h, offset: mixed(h + data[begin + offset] + np.uint64(1))
    right = [mixed(core.astype(np.uint64))]
    for k in range(rest):
        right.append(grow(right[-1], depth * block + k))
    left = np.zeros(len(core), dtype=np.uint64)
    spans = np.full((len(texts), 2), -1)
    first, last = np.full(len(texts), 1 << 62), np.full(len(texts), -1)
    for before in range(block):  # windows that start so many bytes before the first whole block
        if before:
            left = grow(left, -before)
        inside = np.flatnonzero((at >= before) & (at - before + window <= sizes[of]))
        _, kind, n = np.unique(mixed(left[inside]) + right[rest - before][inside], return_inverse=True, return_counts=True)
        again = inside[n[kind] > 1]
        np.minimum.at(first, of[again], at[again] - before)
        np.maximum.at(last, of[again], at[again] - before)
    found = last >= 0
    spans[found] = np.stack([first, last], axis=1)[found]
    return spans


def without_shared(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes; strings lie within one text, may overlap, and
    are judged on the input.  Returns one row (id, n_bytes, n_removed, n_spans,
    kept) per input row; ``n_spans`` counts the stretches removed, and ``kept``
    holds the bytes left, which may cut characters.  Null texts are empty.  Every
    row counts as a text of its own, also if it repeats another.
    """
    if window < 2 * SEED:
        raise ValueError(f"a window has at least {2 * SEED} bytes")
    parts = chunks_of(docs, text_col, CHUNK_BYTES)
    chunks = dealt(docs, id_col, text_col, parts)

    def found(rows: pa.Table) -> Iterator[tuple]:
        for first, texts in text_slices(rows["text"]):
            data = b"".join(texts)
            borders = np.cumsum([0, *map(len, texts)])
            yield first, data, borders, *leads(np.frombuffer(data, dtype=np.uint8), borders, window)

    def tally(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *(f[3] for f in found(rows))]), return_counts=True)

    known = totals(chunks, tally, parts)
    fields = "lead long, chunk int, name long, at int, copies int, text binary"

    def lead_texts(rows: pa.Table, sums: pa.Table) -> pa.Table:
        """The distinct texts around the leads that occur again.  Of very frequent leads, the hashes of all windows."""
        hashes, _ = tally(rows)
        total = in_order(sums)
        distinct: dict[bytes, list[int]] = {}
        for _, data, _, lead, place, start, count in found(rows):
            times = total[np.searchsorted(hashes, lead)]
            some = np.flatnonzero(times > 1)
            ends = start + count + window - 1
            for h, x, a, b, n in zip(*(c[some].tolist() for c in (lead.view(np.int64), place - start, start, ends, times))):
                distinct.setdefault(data[a:b], [h, x, 0, n])[2] += 1
        out = []
        for text, (lead, x, copies, times) in distinct.items():
            name = xxhash.xxh3_64_intdigest(text) - (1 << 63)
            if times <= LEAD_TEXTS:
                out.append((lead, name, x, copies, text))
            else:
                out += [(xxhash.xxh3_64_intdigest(text[i:i + window], 1) - (1 << 63), name, i, copies, None) for i in range(len(text) - window + 1)]
        lead, name, x, copies, text = list(zip(*out)) or [[]] * 5
        chunk = rows["chunk"][0].as_py() if rows.num_rows else 0
        return pa.table({"lead": pa.array(lead, pa.int64()), "chunk": pa.array([chunk] * len(out), pa.int32()), "name": pa.array(name, pa.int64()),
                         "at": pa.array(x, pa.int32()), "copies": pa.array(copies, pa.int32()), "text": pa.array(text, pa.binary())})

    around = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(lead_texts, fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["lead"], ARRAY_TEXTS):
            copies, at = table["copies"].to_numpy(), table["at"].to_numpy()
            hashed = table["text"].is_null().to_numpy()
            first, last = at.copy(), at.copy()
            _, kind = np.unique(table["lead"].to_numpy(), return_inverse=True)
            again = np.bincount(kind[hashed], weights=copies[hashed], minlength=len(table))[kind] > 1
            whole = np.flatnonzero(~hashed)
            if len(whole):
                number: dict[bytes, int] = {}
                texts = table["text"].take(whole).to_pylist()
                of = np.array([number.setdefault(t, len(number)) for t in texts])
                lead = np.zeros(len(number), dtype=np.int64)
                lead[of] = at[whole]
                spans = shared_windows(list(number), lead, window)
                several = np.bincount(of, weights=copies[whole]) > 1
                spans[several] = np.stack([np.zeros(len(number), int), np.fromiter(map(len, number), int) - window], axis=1)[several]
                first[whole], last[whole] = spans[of].T
                again[whole] = spans[of, 0] >= 0
            some = table.select(["chunk", "name"]).filter(pa.array(again))
            yield from some.append_column("first", pa.array(first[again], pa.int32())).append_column("last", pa.array(last[again], pa.int32())).to_batches()

    shared = around.repartition("lead").sortWithinPartitions("lead").mapInArrow(compare, "chunk int, name long, first int, last int")

    def clean(rows: pa.Table, spans: pa.Table) -> pa.Table:
        covered: dict[int, tuple[int, int]] = {}
        for name, a, b in zip(*(spans[c].to_pylist() for c in ("name", "first", "last"))):
            lo, hi = covered.get(name, (a, b))
            covered[name] = min(lo, a), max(hi, b)
        out = []
        for _, data, borders, _, _, start, count in found(rows) if rows.num_rows else ():
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for a, b in zip(start.tolist(), (start + count + window - 1).tolist()) if covered else ():
                span = covered.get(xxhash.xxh3_64_intdigest(data[a:b]) - (1 << 63))
                if span:
                    change[a + span[0]] += 1
                    change[a + span[1] + window] -= 1
            gone = np.cumsum(change[:-1]) > 0
            values = np.frombuffer(data, dtype=np.uint8)
            for a, b in zip(borders.tolist(), borders[1:].tolist()):
                own = gone[a:b]
                removed = int(own.sum())
                spans_of = int((np.diff(own.astype(np.int8), prepend=0) > 0).sum()) if removed else 0
                out.append((b - a, removed, spans_of, values[a:b][~own].tobytes() if removed else data[a:b]))
        numbers = list(zip(*out)) or [[]] * 4
        return pa.table([rows["id"], *(pa.array(n, pa.int64()) for n in numbers[:3]), pa.array(numbers[3], pa.binary())],
                        names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        clean, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
