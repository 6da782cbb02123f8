"""SimHash near-duplicates: fingerprints, and links at a bounded bit distance.

Two fingerprints of 8 bytes that differ in at most 3 bits agree in at least 5
byte positions.  The index therefore lists each fingerprint under sets of three
positional bytes, chosen so that any 5 agreeing positions contain one of them.
Fingerprints that meet have their agreeing positions tallied; those that reach
the guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import blocks, checkpointed, components, per_text, sorted_groups

ship_by_value(__name__)

BYTES = 8
#: Byte positions of an index key: both halves' triples, since any 5 of the 8
#: positions have 3 in one half.
KEY_POSITIONS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit majority vote over the XXH64 (seed 42) of the word shingles.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text of fewer words than a shingle has one shingle; one without words,
    and a null text, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 4096):
        part = hashes[lo:lo + 4096].view(np.uint8).reshape(-1, BYTES)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row (id, columns in ``keep``, fp) per document; fp holds the 64 bits as a signed long."""
    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)]
    return per_text(docs, make, "fp long", id_col, text_col, keep)


def near_forest(fps: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same fingerprints as all links of the block do.

    Every fingerprint is compared with all that are not reached yet, so a
    dense block costs few comparisons and yields a forest, not all pairs.
    """
    octets = fps.view(np.uint8).reshape(-1, BYTES)
    rest = np.arange(len(fps))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            shared = (octets[rest] == octets[at]).sum(axis=1)
            near = (shared >= BYTES - distance) & (np.bitwise_count(fps[rest] ^ fps[at]) <= distance)
            for other in rest[near]:
                yield int(fps[at].view(np.int64)), int(fps[other].view(np.int64))
            queue.extend(rest[near])
            rest = rest[~near]


def links(nodes: DataFrame, distance: int, block_rows: int = 4096) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that keep their components."""
    if not 0 <= distance <= 3:
        raise ValueError("the index guarantees links up to 3 differing bits")
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    keys = [F.lit(k) * (1 << 24) + byte[x] * (1 << 16) + byte[y] * (1 << 8) + byte[z]
            for k, (x, y, z) in enumerate(KEY_POSITIONS)]
    postings = nodes.select("fp", F.explode(F.array(*keys)).alias("key"))
    dealt = blocks(postings, "key", "fp", block_rows).select("key", "lo", "hi", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in sorted_groups(batches, 3):
            fps = group.column("fp").to_numpy().view(np.uint64)
            found.extend(near_forest(fps, distance))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return (dealt.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
            .mapInArrow(run, "a long, b long"))


def fingerprint_groups(prints: DataFrame, distance: int, id_col: str) -> DataFrame:
    """(fp, root, component_id) of every distinct fingerprint: one fingerprint of its group, and the group's smallest id."""
    nodes = checkpointed(prints.groupBy("fp").agg(F.min(id_col).alias("least")))
    member = components(links(nodes, distance)).join(nodes.withColumnRenamed("fp", "id"), "id")
    best = member.groupBy("root").agg(F.min("least").alias("best"))
    linked = checkpointed(member.join(best, "root").select(F.col("id").alias("fp"), "root", "best"))
    return checkpointed(nodes.join(linked, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("best", "least").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable.  Rows without an id are linked
    like any other; a group of such rows alone has a null component.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    return prints.join(fingerprint_groups(prints, distance, id_col), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, all columns unchanged.

    The one with the smallest id stays; rows without an id come last.  Texts that
    share an id are judged each by itself, and of rows equal in id and text one stays.
    """
    name = F.xxhash64(F.col(id_col), F.col(text_col))
    prints = checkpointed(fingerprints(docs.withColumn("_name", name), shingle, id_col, text_col, ("_name",)))
    groups = fingerprint_groups(prints, distance, id_col).select("fp", "root")
    first = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "_name"))
    stay = prints.join(groups, "fp").groupBy("root").agg(first.alias("first")).select(F.col("first._name").alias("_name"))
    return docs.withColumn("_name", name).join(stay, "_name", "left_semi").dropDuplicates(["_name"]).select(docs.columns)
