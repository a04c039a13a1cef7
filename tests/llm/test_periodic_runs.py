"""Periodic runs against a plain search over all periods."""

import hashlib
import random

from basketlens.llm import periodic_runs

from tests.llm.conftest import PROSE


def plain_runs(words, shortest=12):
    """(start, length, period) of every run, by comparing all words a period apart."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(shortest, 2 * period) and not any((at, length, p) in found for p in range(1, period)):
                found.add((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 10]))).encode() for _ in range(rng.randint(0, 120))]
    if words and rng.random() < 0.6:
        first = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - first) // 2))
        words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        words[rng.randrange(len(words))] = b"other"
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        texts = [random_words(rng) for _ in range(rng.randint(1, 6))]
        texts += texts[:1]
        want = [(i, *run) for i, words in enumerate(texts) for run in plain_runs(words)]
        assert [tuple(r) for r in periodic_runs.find_runs(texts).tolist()] == want


def test_long_texts_and_grid_pairs_in_slices(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 100)
    words = [b"a", b"b", b"a"] * 700 + [b"c"] + [b"x"] * 500
    assert [tuple(r[1:]) for r in periodic_runs.find_runs([words]).tolist()] == plain_runs(words)


def test_digests_of_odd_documents(spark, odd_docs):
    extra = spark.createDataFrame([(50, "x " * 20 + "\x1c end end", "n"), (51, "a b c " * 5 + "a b  x", "n")], odd_docs.schema)
    docs = odd_docs.unionByName(extra)
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = (r.doc_id, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        want.append((*row, sha(lines.encode()), sha(b" ".join(w for i, w in enumerate(words) if i not in repeated))))
    got = [tuple(r) for r in periodic_runs.run_digests(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(r[1] for r in want)


def test_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(PROSE, 1, "mine")], "text string, other int, runs string")
    row = periodic_runs.periodic_runs(docs).first()
    assert row.asDict() == {"text": PROSE, "other": 1, "runs": [], "collapsed": PROSE}
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
