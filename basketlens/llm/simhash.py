"""SimHash near-duplicates, found by covering the fingerprints with anchor points.

Fingerprints that differ in at most ``t`` of 64 bits differ in at most
``t // 2`` bits of one half. The 32-bit halves are covered by anchors: the
words of the Hamming(31, 26) code, with the last bit free, of which every
half has one within a single bit. A half is sent to every anchor within that
covering radius plus ``t // 2``, so two close halves always meet at the anchor
next to one of them. Only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlens.llm.components import connected_components
from basketlens.llm.storage import numbered, only_rows, stored

SHINGLE = 3
MAX_BITS = 2
COVERING_RADIUS = 1
# A group at an anchor is compared in blocks of about this many fingerprints,
# every two blocks in a task of their own.
BLOCK = 4096
SMALL_GROUP = 64  # up to this size all close pairs are given; beyond, a spanning forest
COMPARED_ROWS = 100_000


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """Majority vote of the XXH64 hashes (seed 42) of all ``size``-word shingles."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    votes, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, size: int = SHINGLE) -> Column:
    """64-bit SimHash of a text column; NULL and wordless texts give 0."""

    @F.arrow_udf(LongType())
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), size) for t in texts], pa.int64())

    return compute(F.coalesce(text, F.lit("")))


def _flips(reach: int) -> list[list[int]]:
    """By syndrome, the changes of at most ``reach`` bits that lead a half to an anchor."""
    flips: list[list[int]] = [[] for _ in range(32)]
    for n in range(reach + 1):
        for bits in combinations(range(32), n):
            syndrome = 0
            for b in bits:
                syndrome ^= (b + 1) % 32  # bit 31 is free: its column is zero
            flips[syndrome].append(sum(1 << b for b in bits))
    return flips


def anchors(half: Column, reach: int) -> Column:
    """All anchors within ``reach`` bits of a 32-bit number."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << b for b in range(31) if (b + 1) >> k & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    table = F.array(*(F.array(*(F.lit(f).cast("long") for f in flips)) for flips in _flips(reach)))
    return F.transform(F.get(table, syndrome.cast("int")), lambda flip: half.bitwiseXOR(flip))


def _forest(left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """A spanning forest of the links between two blocks, as rows of two fingerprints."""
    nodes = np.unique(np.concatenate([left, right]))
    root = np.arange(len(nodes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept, at = [], np.searchsorted(nodes, right)
    for value in left:
        near = at[np.bitwise_count((right ^ value).view(np.uint64)) <= most]
        me = int(np.searchsorted(nodes, value))
        for other in near[root[near] != root[me]].tolist():
            a, b = top(me), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((nodes[me], nodes[other]))
    return np.array(kept, np.int64).reshape(-1, 2)


def _compare_groups(rows: np.ndarray, most: int) -> np.ndarray:
    """Links within each group of ``rows`` (group columns anchor, i, j, then own and fp), in group order."""
    changes = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    edges = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(rows)]])
    sizes = np.diff(edges)
    # Rows of small groups meet the next row, the one after it, and so on, all groups at once.
    left = np.repeat(edges[1:], sizes) - np.arange(len(rows)) - 1
    left[np.repeat(sizes > SMALL_GROUP, sizes)] = 0
    found, step, fp = [], 1, rows[:, 4]
    at = np.flatnonzero(left >= step)
    while len(at):
        close = at[np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= most]
        found.append(np.stack([fp[close], fp[close + step]], axis=1))
        step += 1
        at = at[left[at] >= step]
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        group = rows[edges[k] : edges[k + 1]]
        i, j = group[0, 1:3]
        found.append(_forest(group[group[:, 3] == i, 4], group[group[:, 3] == j, 4], most))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _compare(most: int):
    """A function for ``mapInArrow`` over rows in group order; holds whole groups at a time."""

    def scan(batches):
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1))
            if sum(map(len, waiting)) < COMPARED_ROWS:
                continue
            rows = np.concatenate(waiting)
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            waiting = [rows[cut:]]
            yield _as_batch(_compare_groups(rows[:cut], most) if cut else rows[:0, :2])
        if waiting:
            yield _as_batch(_compare_groups(np.concatenate(waiting), most))

    return scan


def _as_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])


def close_pairs(fingerprints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``most`` bits of each other.

    ``fingerprints`` has one column ``fp`` of distinct values. Every group at an
    anchor is compared in full. In large groups, links that close a circle are left
    out, so that links never outnumber the fingerprints at anchors by much.
    """
    fp = F.col("fp")
    reach = COVERING_RADIUS + most // 2
    low = anchors(fp.bitwiseAND(F.lit(0xFFFFFFFF)), reach)
    high = F.transform(anchors(F.shiftrightunsigned(fp, 32), reach), lambda a: a + F.lit(1 << 32))
    placed = fingerprints.withColumn("anchor", F.explode(F.concat(low, high)))
    shared = placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # A fingerprint goes to every pair of blocks that holds its own.
    met = (
        placed.join(stored(shared, "anchors"), "anchor")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", "fp", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    groups = met.select("anchor", "i", "j", "own", "fp").repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
    return groups.mapInArrow(_compare(most), "a long, b long").distinct()


def _grouped(prints: DataFrame, most: int) -> DataFrame:
    """(fp, first, component): distinct fingerprints, what came with them, and their groups."""
    nodes = stored(prints, "nodes")
    groups = connected_components(close_pairs(nodes.select("fp"), most))
    return nodes.join(groups, nodes.fp == groups.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id): each document's fingerprint and group.

    Groups are the connected components of the links between fingerprints;
    component_id is the smallest doc_id in the group. Equal fingerprints count
    as one node, so copies cost nothing. Documents without words share the
    fingerprint 0; repeated rows stay, and a NULL doc_id joins its group
    without naming it.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), size).alias("fp")), "fingerprints")
    named = stored(_grouped(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), most), "groups")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = stored(named.join(least, "component").select("fp", "component_id"), "members")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of every near-duplicate group: one with the smallest doc_id, or without any if none has one."""
    rows = numbered(docs)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    prints = rows.select(order.alias("at"), fingerprint_column(F.col("text")).alias("fp"))
    groups = _grouped(prints.groupBy("fp").agg(F.min("at").alias("first")), MAX_BITS)
    chosen = groups.groupBy("component").agg(F.min("first").alias("first")).select("first._row")
    return only_rows(rows, chosen).select(docs.columns)
