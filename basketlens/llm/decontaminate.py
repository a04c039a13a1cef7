"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document: each batch of documents is a shard that
stores the positions of every test term as one sorted postings list. A phrase
is looked up from its rarest term in the shard: that term's positions, moved
back by its offset in the phrase, are candidate starts, and the other terms'
offset-adjusted postings are intersected with them, rarest first. With a slop,
a term may also stand a few words off, which gives proximity matches.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

# Words are runs of digits, letters and all characters outside ASCII.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW = 13
BLOCK_BYTES = 16_000_000  # test text that one pass over the documents looks for
STEP_CANDIDATES = 1_000_000
SHARD_TEXTS = 2000  # documents of one index shard

FOUND = "struct<n_words:bigint,matches:array<struct<item_id:string,start:int,end:int,exact:boolean>>>"


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class PhraseSet:
    """The windows of a block of test items, by term number."""

    def __init__(self, items: list[tuple[str | None, str]], window: int, slop: int) -> None:
        self.slop, self.ids, self.terms = slop, [i for i, _ in items], {}
        number = self.terms.setdefault
        by_length: dict[int, list[tuple[int, int, list[int]]]] = {}
        for k, (_, text) in enumerate(items):
            words = [number(w, len(self.terms)) for w in split_words(text)]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                by_length.setdefault(size, []).append((k, at, words[at : at + size]))
        self.windows = {
            size: (np.array([k for k, _, _ in rows]), np.array([w for _, _, w in rows]))
            for size, rows in by_length.items()
        }
        self.gap = max(self.windows, default=0) + 2 * slop + 1

    def search(self, texts: list[str]) -> list[dict]:
        """Index ``texts`` as one shard and look up every window in it."""
        get, ids, counts = self.terms.get, [], []
        for text in texts:
            words = split_words(text)
            ids.append(np.fromiter(map(get, words, repeat(-1)), np.int64, len(words)))
            counts.append(len(words))
        # Documents lie apart by more than a window, so no match crosses two.
        base = np.cumsum([0, *(n + self.gap for n in counts)]) + self.gap
        span = int(base[-1]) + self.gap
        keys = [t[at] * span + at + b for t, b in zip(ids, base) if len(at := np.flatnonzero(t >= 0))]
        found = self._lookup(np.sort(np.concatenate(keys)), span) if keys else []
        out = [{"n_words": n, "matches": []} for n in counts]
        for item, start, end, exact in found:
            k = int(np.searchsorted(base, start, "right")) - 1
            first, last = max(start - int(base[k]), 0), min(end - int(base[k]), counts[k])
            out[k]["matches"].append({"item_id": self.ids[item], "start": first, "end": last, "exact": exact})
        return out

    def _lookup(self, postings: np.ndarray, span: int) -> list[tuple[int, int, int, bool]]:
        edges = np.searchsorted(postings, np.arange(len(self.terms) + 1) * span)
        counts, found = np.diff(edges), []
        for size, (items, windows) in self.windows.items():
            own = counts[windows]
            some = np.flatnonzero(own.min(axis=1) > 0)
            order = np.argsort(own[some], axis=1, kind="stable")
            rarest = windows[some, order[:, 0]]
            ends = np.cumsum(counts[rarest])
            at = 0
            while at < len(some):  # bounded numbers of candidates at a time
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STEP_CANDIDATES, "right")))
                found += self._intersect(postings, span, edges, size, items, windows, some[at:to], order[at:to])
                at = to
        return _runs(found)

    def _intersect(self, postings, span, edges, size, items, windows, rows, order) -> list[np.ndarray]:
        first = windows[rows, order[:, 0]]
        n = edges[first + 1] - edges[first]
        which = np.repeat(np.arange(len(rows)), n)
        within = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        start = postings[edges[first][which] + within] % span - order[which, 0]
        exact = np.ones(len(which), bool)
        for j in range(1, size):
            term, offset = windows[rows[which], order[which, j]], order[which, j]
            wanted = term * span + start + offset
            near = np.searchsorted(postings, wanted - self.slop)
            there = postings[np.minimum(near, len(postings) - 1)]
            keep = (near < len(postings)) & (there <= wanted + self.slop)
            if self.slop:
                at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                exact &= postings[at] == wanted
            which, start, exact = which[keep], start[keep], exact[keep]
            if not len(which):
                return []
        return [np.stack([items[rows[which]], start, start + size, exact], axis=1)]


def _runs(found: list[np.ndarray]) -> list[tuple[int, int, int, bool]]:
    """Join overlapping windows of the same item and kind into maximal runs."""
    if not found:
        return []
    rows = np.unique(np.concatenate(found), axis=0)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 3], rows[:, 0]))]
    runs: list[list[int]] = []
    for item, start, end, exact in rows.tolist():
        if runs and runs[-1][0] == item and runs[-1][3] == exact and start <= runs[-1][2]:
            runs[-1][2] = max(end, runs[-1][2])
        else:
            runs.append([item, start, end, exact])
    return [(item, start, end, bool(exact)) for item, start, end, exact in runs]


def _searcher(phrases):
    """A column function that looks up the broadcast ``phrases`` in texts."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        rows, found = texts.to_pylist(), []
        for at in range(0, len(rows), SHARD_TEXTS):
            found += phrases.value.search(rows[at : at + SHARD_TEXTS])
        match = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(match))]))

    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Add ``found``: each document's number of words and its matches with test items.

    A match is a run of words, [start, end), in which every ``window``
    consecutive words of an item occur (a shorter item: all of it); ``exact``
    is false where terms stand up to ``slop`` words off. Whole texts are
    searched, for all items; NULL texts have no words and NULL items no
    windows. Test sets over ``BLOCK_BYTES`` are looked up in several passes,
    each with its result stored, so that workers hold one block at a time.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(PhraseSet([tuple(r) for r in own.collect()], window, slop))

        result = _searcher(phrases)(F.coalesce("text", F.lit("")))
        if block == 0:
            docs = docs.withColumn("found", result)
        else:
            docs = stored(docs, "decontaminate").withColumn("_more", result)
            both = F.struct(F.col("found.n_words"), F.concat("found.matches", "_more.matches").alias("matches"))
            docs = docs.withColumn("found", both).drop("_more")
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the verdict.

    Adds to ``docs``: n_words, n_hit (words inside any match), n_items,
    items_sha256 (of the sorted item ids, joined by commas) and contaminated:
    at least a twentieth of the words are hit.
    """
    matches = F.sort_array(F.transform("found.matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    covered = F.aggregate(
        matches,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(m["end"] - F.greatest(m["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], m["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    ids = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"])))
    return (
        find_benchmark_text(docs, benchmark)
        .withColumns({"n_words": F.col("found.n_words"), "n_hit": covered, "_ids": ids})
        .withColumns(
            {
                "n_items": F.size("_ids").cast("long"),
                "items_sha256": F.sha2(F.concat_ws(",", "_ids").cast("binary"), 256),
                "contaminated": (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")),
            }
        )
        .drop("found", "_ids")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return contamination(docs.select(F.struct("*").alias("_row"), "text"), benchmark).where("not contaminated").select("_row.*")
