"""Passages that repeat within a corpus, removed from all but their first place.

A suffix is a document from one of its words on.  Suffixes that begin with the
same ``window`` words meet in a node of the corpus' suffix tree that is at
least so deep; each such node is a repeat.  The tree is built in parts.  Every
window of words has a lead, its run of ``SEED`` words with the smallest hash;
equal windows have equal leads, so the suffixes of one lead form subtrees of
their own.  Leads that occur once hold no repeat and are left out.  A lead with
very many suffixes has them dealt into several groups, whose nodes are merged
by the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlens._shipping import ship_by_value
from tickerlens.llm.corpus_counts import MIX, WordHasher, dealt, in_order, mixed, n_chunks, text_slices, totals

ship_by_value(__name__)

SEED = 5
#: Suffix runs of one lead that form a group, and suffix runs whose subtrees a task builds at a time.
GROUP_RUNS, TREE_RUNS = 1000, 40_000
LAST = (1 << 63) - 1


def leads(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive windows with one lead: the lead's hash, the first window's start, the number of windows.

    ``offsets`` are the borders of documents, which no window crosses.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds = np.zeros(len(words) - SEED + 1, dtype=np.uint64)
    for i in range(SEED):
        seeds = mixed(seeds + words[i:i + len(seeds)])
    least, place, width, reach = seeds, np.arange(len(seeds)), 1, window - SEED + 1
    while width < reach:  # the smallest of ever more seeds, the first one of equals
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + window <= ends)
    place = place[starts]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return seeds[place[first]], starts[first], np.diff(first, append=len(place))


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit hash of every window; windows that differ in one word's hash only never share it."""
    hashes, spread = np.zeros(max(0, len(words) - window + 1), dtype=np.uint64), mixed(words)
    for i in range(window):
        hashes = hashes * np.uint64(MIX) + spread[i:i + len(hashes)]
    return hashes


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def first_leaves(runs: pa.Table, window: int) -> pa.Table:
    """Build the subtrees of some leads and return the first leaf of every node of depth ``window``.

    The subtree is held as its suffixes in sorted order: neighbours that share
    ``window`` words hang below one node.  Leaves come by document and start.
    Runs hold half of each word's hash, so suffixes are also compared by the
    hash of their whole window, which tells apart words with equal halves.
    """
    texts = runs["words"].to_pylist()
    words = np.frombuffer(b"".join(texts), dtype="<u4")
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) // 4
    column = lambda name: runs[name].to_numpy()
    windows = sizes - window + 1
    run = np.repeat(np.arange(len(texts)), windows)
    step = ragged(np.zeros(len(texts), dtype=np.int64), windows)
    suffixes = np.zeros((len(run), (window + 1) // 2 + 1), dtype=np.uint64)
    suffixes[:, -1] = np.frombuffer(b"".join(runs["hashes"].to_pylist()), dtype="<u8")
    suffixes.view(np.uint32)[:, :window] = np.lib.stride_tricks.sliding_window_view(words, window)[ragged(np.cumsum(sizes) - sizes, windows)]
    start, ids, rows = column("start")[run] + step, column("id")[run], column("row")[run]
    order = np.lexsort((rows, start, ids, *suffixes.T[::-1]))
    ordered = suffixes[order]
    leaf = order[np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])]

    parted = column("groups")[run[leaf]] > 1
    whole, part = leaf[~parted], leaf[parted]
    marks = np.bincount(run[whole], weights=2.0 ** step[whole], minlength=len(texts)).astype(np.int64)
    some = np.flatnonzero(marks)
    names = [r.tobytes() for r in np.stack([column("row")[some], column("start")[some]], axis=1)]
    names += [r.tobytes() for r in suffixes[part]]
    both = lambda a, b: pa.array(np.concatenate([a, b]).astype(np.int64))
    return pa.table({"node": pa.array(names, pa.binary()), "id": both(column("id")[some], ids[part]),
                     "start": both(column("start")[some], start[part]), "row": both(column("row")[some], rows[part]),
                     "marks": both(marks[some], np.ones(len(part)))})


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, but for the last, that end where a group of a sorted stream ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        values = np.stack([table[k].to_numpy() for k in keys], axis=1)
        cut = int((values != values[-1]).any(axis=1).sum())  # sorted: all before the last group
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Earlier means a smaller id, or the same id and an earlier start; rows
    without an id come last.  Words are parted by ASCII white space and taken
    unchanged.  Returns one row (id, n_words, n_removed, kept) per input row;
    ``kept`` has the words left, joined by one space.  Null and empty texts have no
    words.  Rows equal in id and text keep the same words.
    """
    if not SEED <= window <= SEED + 50:
        raise ValueError(f"a window has {SEED} to {SEED + 50} words")
    chunks = dealt(docs, id_col, text_col)
    parts = n_chunks(docs)

    def found(rows: pa.Table) -> Iterator[tuple]:
        hasher = WordHasher()
        for first, texts in text_slices(rows["text"]):
            words, offsets = hasher.words(texts)
            yield first, texts, words, offsets, *leads(words, offsets, window)

    def tally(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([f[4] for f in found(rows)]), return_counts=True)

    known = totals(chunks, tally).repartition(parts // 2, "chunk")

    def repeated(rows: pa.Table, sums: pa.Table) -> Iterator[tuple]:
        """What ``found`` returns for the leads that occur again, with their totals."""
        slices = list(found(rows))
        of, total = np.unique(np.concatenate([f[4] for f in slices])), in_order(sums)
        for first, texts, words, offsets, lead, start, count in slices:
            times = total[np.searchsorted(of, lead)]
            again = times > 1
            yield first, texts, words, offsets, lead[again], start[again], count[again], times[again]

    def cut(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Successive values as binaries of so many values each."""
        ends = np.concatenate([[0], np.cumsum(sizes * values.itemsize)]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])

    def suffix_runs(rows: pa.Table, sums: pa.Table) -> pa.Table:
        out = []
        ids = rows["id"].fill_null(LAST).to_numpy()
        names = rows["row"].to_numpy()
        for first, _, words, offsets, lead, start, count, times in repeated(rows, sums) if rows.num_rows else ():
            doc = np.searchsorted(offsets, start, side="right") - 1
            sizes = count + window - 1
            text = cut(words[ragged(start, sizes)].astype("<u4"), sizes)
            hashes = cut(window_hashes(words, window)[ragged(start, count)].astype("<u8"), count)
            groups = -(-times // GROUP_RUNS)
            row, start = names[first + doc], start - offsets[doc]
            spread = mixed(row.view(np.uint64) + start.astype(np.uint64)) % groups.astype(np.uint64)
            out.append(pa.table({
                "lead": lead.view(np.int64), "part": spread.astype(np.int64), "groups": groups, "id": ids[first + doc], "row": row, "start": start,
                "words": text, "hashes": hashes}))
        return pa.concat_tables(out) if out else run_schema.empty_table()

    run_fields = "lead long, part long, groups long, id long, row long, start long, words binary, hashes binary"
    run_schema = pa.schema([(f.name, pa.binary() if f.name in ("words", "hashes") else pa.int64()) for f in StructType.fromDDL(run_fields)])
    runs = chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(suffix_runs, run_fields)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["lead", "part"], TREE_RUNS):
            yield from first_leaves(table, window).to_batches()

    leaves = (runs.repartition("lead", "part").sortWithinPartitions("lead", "part")
              .mapInArrow(trees, "node binary, id long, start long, row long, marks long"))
    firsts = leaves.groupBy("node").agg(F.min(F.struct("id", "start", "row", "marks")).alias("f")).select(
        F.pmod("f.row", F.lit(parts)).cast("int").alias("chunk"), F.lit(None).cast("int").alias("part"),
        F.lit(None).cast("binary").alias("totals"), "f.row", "f.start", "f.marks")
    none = F.lit(None).cast("long")
    facts = known.select("chunk", "part", "totals", none.alias("row"), none.alias("start"), none.alias("marks")).unionAll(firsts)

    def clean(rows: pa.Table, facts: pa.Table) -> pa.Table:
        is_total = facts["part"].is_valid()
        stay = facts.filter(facts["part"].is_null()).sort_by("row")
        names, at, marks = (stay[c].to_numpy() for c in ("row", "start", "marks"))
        own = rows["row"].to_numpy()
        n_words, n_removed, kept = [], [], []
        for first, texts, words, offsets, _, start, count, _ in repeated(rows, facts.filter(is_total)) if rows.num_rows else ():
            later = np.zeros(len(words) + 1, dtype=bool)
            later[ragged(start, count)] = True
            mine = own[first:first + len(texts)]
            lo, hi = np.searchsorted(names, mine), np.searchsorted(names, mine, side="right")
            pick = ragged(lo, hi - lo)
            place = np.repeat(offsets[:-1], hi - lo) + at[pick]
            for bit in range(window - SEED + 1):
                later[place[marks[pick] >> bit & 1 == 1] + bit] = False
            covers = np.concatenate([np.zeros(window, dtype=np.int64), np.cumsum(later)])
            gone = covers[window:-1] > covers[:-window - 1]
            for text, a, b in zip(texts, offsets, offsets[1:]):
                removed = int(gone[a:b].sum())
                left = compress(text.split(), ~gone[a:b]) if removed else text.split()
                n_words.append(b - a)
                n_removed.append(removed)
                kept.append(b" ".join(left))
        return pa.table({id_col: rows["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return chunks.groupBy("chunk").cogroup(facts.groupBy("chunk")).applyInArrow(
        clean, f"`{id_col}` long, n_words long, n_removed long, kept string")
