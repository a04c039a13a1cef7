"""Periodic runs in texts: stretches in which a sequence of words repeats over and over.

The words of many texts form one sequence, with a mark of its own behind each
text, and recompression turns it into a run-length grammar: by turns, blocks of
one repeated symbol and pairs of neighbouring symbols become new symbols, until
no two symbols are equal. Equal stretches get equal symbols wherever they lie,
but for a few at their borders. So how far the words from two places agree is
found by climbing the grammar while the symbols agree and descending again.

A run of period q and at least two periods has two places that are neighbours
on the grid of the multiples of q and hold the same word. Those pairs are the
candidates, and the extensions to both sides give the exact runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SHORTEST_RUN = 12  # words
WORDS_AT_ONCE = 500_000  # of texts that share a grammar; a longer text has its own
PAIRS_AT_ONCE = 2_000_000  # grid pairs looked at together
RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass
class Level:
    """One step of the grammar: its symbols, and how they form those of the next step."""

    symbols: np.ndarray
    first: np.ndarray  # place of each next symbol's first part
    parent: np.ndarray  # place of the next symbol that each symbol is part of
    right: np.ndarray | None  # for pairs: whether a symbol can only be the second part; None for blocks


def _next_level(symbols: np.ndarray, starts: np.ndarray, named: np.ndarray, key: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """Symbols of the next step: the first part's own, or a new one by ``key`` where ``named``."""
    following = symbols[starts]
    if named.any():
        names, which = np.unique(key[named], return_inverse=True)
        following[named] = fresh + which
        fresh += len(names)
    return following, fresh


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar's steps over ``symbols`` (from 0 up), the last one without repeated symbols."""
    levels, fresh, turn = [], int(symbols.max(initial=0)) + 1, 0
    while True:
        # Blocks of one symbol.
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        levels.append(Level(symbols, starts, np.repeat(np.arange(len(starts)), sizes), None))
        symbols, fresh = _next_level(symbols, starts, sizes > 1, symbols[starts] << 32 | sizes, fresh)
        # Pairs of a left and a right symbol; which ones are right is dealt anew each time.
        turn += 1
        mixed = (symbols + turn).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        right = (mixed >> np.uint64(40 + turn % 20) & np.uint64(1)).astype(bool)
        second = np.append(False, ~right[:-1] & right[1:])
        starts = np.flatnonzero(~second)
        paired = np.append(second, False)[starts + 1]
        levels.append(Level(symbols, starts, np.cumsum(~second) - 1, right))
        beside = symbols[np.minimum(starts + 1, len(symbols) - 1)]
        symbols, fresh = _next_level(symbols, starts, paired, symbols[starts] << 32 | beside, fresh)
        if len(np.unique(symbols)) == len(symbols):
            levels.append(Level(symbols, np.arange(0), np.arange(0), None))
            return levels


def extensions(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on, rightwards (1) or leftwards (-1).

    The places of a pair differ, and a symbol that occurs once stands at both
    ends of the sequence.
    """
    at, to = a.copy(), b.copy()
    going, stopped = np.arange(len(a)), []

    def last(level: Level, block: np.ndarray) -> np.ndarray:
        """Farthest symbol of a block in the direction of the search."""
        if step < 0:
            return level.first[block]
        return np.append(level.first, len(level.symbols))[block + 1] - 1

    def nearest(level: Level, place: np.ndarray) -> np.ndarray:
        """The part of a symbol that the search meets first."""
        if step > 0:
            return level.first[place]
        return np.append(level.first, len(level.symbols))[place + 1] - 1

    def common(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Symbols that the rest of two blocks of one symbol have in common."""
        return np.minimum(np.abs(last(level, level.parent[x]) - x), np.abs(last(level, level.parent[y]) - y)) + 1

    for level in levels:
        x, y = at[going], to[going]
        equal = level.symbols[x] == level.symbols[y]
        if level is levels[-1]:
            equal[:] = False
        halted = [going[~equal]]
        going, x, y = going[equal], x[equal], y[equal]
        if level.right is None and len(going):
            n = step * common(level, x, y)
            at[going], to[going] = x + n, y + n
            # Blocks of different length end the agreement here.
            whole = np.abs(last(level, level.parent[x]) - x) == np.abs(last(level, level.parent[y]) - y)
            halted.append(going[~whole])
            going = going[whole]
        elif len(going):
            # A symbol that may belong to one before it is passed, so that both go on at a border.
            n = step * (level.right[x] == (step > 0))
            at[going], to[going] = x + n, y + n
        stopped.append(np.concatenate(halted))
        if len(going):
            at[going], to[going] = level.parent[at[going]], level.parent[to[going]]

    back = np.arange(0)
    for i in range(len(levels) - 1, 0, -1):
        back, level = np.concatenate([back, stopped[i]]), levels[i - 1]
        if not len(back):
            continue
        x, y = nearest(level, at[back]), nearest(level, to[back])
        equal = level.symbols[x] == level.symbols[y]
        n = np.where(equal, common(level, x, y) if level.right is None else 1, 0)
        at[back], to[back] = x + step * n, y + step * n
    return np.abs(at - a)


def _grid_pairs(symbols: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of neighbours on the grid of each period that hold the same word.

    ``ends`` are the places behind the texts; each grid starts where its text does.
    """
    starts = np.append(1, ends[:-1] + 1)
    sizes = ends - starts
    period, places, periods, pending = 1, [], [], 0
    longest = int(sizes.max(initial=0))
    while 2 * period <= longest:
        own = 2 * period <= sizes
        starts, sizes = starts[own], sizes[own]
        many = (sizes - 1) // period  # pairs of each text
        total = int(many.sum())
        before = np.cumsum(many) - many
        for low in range(0, total, PAIRS_AT_ONCE):
            n = np.arange(low, min(total, low + PAIRS_AT_ONCE))
            text = np.searchsorted(before, n, "right") - 1 if len(many) > 1 else np.zeros(len(n), np.int64)
            place = starts[text] + (n - before[text]) * period
            place = place[symbols[place] == symbols[place + period]]
            places.append(place)
            periods.append(np.full(len(place), period))
            pending += len(place)
            if pending >= PAIRS_AT_ONCE:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, pending = [], [], 0
        period += 1
    if pending:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], shortest: int = SHORTEST_RUN) -> np.ndarray:
    """(text, start, length, period) of every run, in this order.

    A run is a stretch of ``shortest`` words or more, and of two periods or
    more, that no word beside it continues; its period is the smallest one.
    """
    names: dict[bytes, int] = {}
    flat = [0]  # a symbol of its own stands at both ends and behind each text
    for words in texts:
        flat += [names.setdefault(w, len(names)) for w in words]
        flat.append(-1)
    symbols = np.array(flat, np.int64)
    ends = np.flatnonzero(symbols == -1)
    symbols[ends] = len(names) + np.arange(len(ends))
    symbols[0] = len(names) + len(ends)

    found, levels = [np.empty((0, 3), np.int64)], None
    for place, period in _grid_pairs(symbols, ends):
        levels = levels or recompress(symbols)
        ahead = extensions(levels, place, place + period, 1)
        behind = extensions(levels, place - 1, place + period - 1, -1)
        length = ahead + behind + period
        run = (ahead + behind >= period) & (length >= shortest)
        found.append(np.unique(np.stack([(place - behind)[run], length[run], period[run]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period give the same stretch; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    text = np.searchsorted(ends, runs[:, 0])
    start = runs[:, 0] - np.append(0, ends)[text] - 1
    runs = np.stack([text, start, runs[:, 1], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, with only the first period of every run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    _, start, length, period = runs.T
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of a bounded number of words."""
    group, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()  # at ASCII white space
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Add the periodic runs of each ``text`` and the text without the repeats.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists
    (start, length, period) by start, then period; ``collapsed`` has all words
    but those of a run behind its first period, joined by blanks. NULL and empty
    texts have no runs and an empty ``collapsed``. Other columns and repeated
    rows stay; given columns named ``runs`` or ``collapsed`` are replaced.
    """
    kept = docs.drop("runs", "collapsed")

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        starts, lists, collapsed = [0], [], []
        for words in _groups(texts):
            runs = find_runs(words, shortest)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(words) + 1))
            collapsed += [without_repeats(w, runs[a:b]) for w, a, b in zip(words, bounds, bounds[1:])]
            starts += (starts[-1] + bounds[1:]).tolist()
            lists.append(runs[:, 1:])
        flat = np.concatenate([np.empty((0, 3), np.int64), *lists])
        items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
        both = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), items), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(both, ["runs", "collapsed"])

    return kept.withColumn("_found", find("text")).select(*kept.columns, "_found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of the runs and the collapsed text.

    Of runs of equal length the one with the smallest start, then period, is
    given; a document without runs has NULLs there.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.get(F.sort_array(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("best"), F.array_join(lines, "").alias("listed")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
