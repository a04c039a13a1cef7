"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed, sparse random index vector. A word's vector is the sum
of the index vectors around it, over all texts of the corpus, scaled to unit
length, plus its own index vector. Words fall into a fixed number of hash
buckets, so the table of vectors has the same size for any corpus. A document
is the mean of its words' vectors; a two-layer network turns it into a
probability, which a temperature fitted on rows set aside calibrates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.caches import keep_only

# Words, and runs of other signs, which tell junk from prose.
TOKENS = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 14
DIMENSIONS = 32
NONZEROS = 4  # entries of +1 or -1 in an index vector
SHORT_TEXT = 4  # words' worth of zeros in every mean, so that few words say less
CONTEXT = 2  # words on either side
TRAINING_ROWS = 20_000  # labelled documents that the network is fitted on, about
HIDDEN = 32
REPEATED = BUCKETS - 1  # stands for a word that follows itself
ACCEPTED = 0.7
BATCH_TEXTS = 500
CACHED_WORDS = 200_000


class _Buckets(dict):
    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = self[token] = zlib.crc32(token.encode()) % REPEATED
        return bucket


_bucket = _Buckets()


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow batch, few at a time, as the whole batch takes much memory in Python."""
    keep_only(_bucket)
    return (texts.slice(at, BATCH_TEXTS).to_pylist() for at in range(0, len(texts), BATCH_TEXTS))


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of the texts in one row, and how many each text has."""
    split = [TOKENS.findall(t) for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    words = np.fromiter(map(_bucket.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
    words[1:][words[1:] == words[:-1]] = REPEATED
    return words, counts


def index_vectors() -> np.ndarray:
    """The random index vector of every bucket, the same in every process."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.int8)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (BUCKETS, 1)), axis=1)[:, :NONZEROS]
    np.put_along_axis(vectors, places, rng.choice(np.array([-1, 1], np.int8), places.shape), axis=1)
    return vectors


def _sum_contexts(batches):
    """One task's sums of the index vectors around each bucket's words."""
    index, total = index_vectors().T.copy(), np.zeros((DIMENSIONS, BUCKETS))
    for batch in batches:
        for texts in _parts(batch.column(0)):
            words, counts = _words(texts)
            text = np.repeat(np.arange(len(counts)), counts)
            near = [(d, text[d:] == text[:-d]) for d in range(1, CONTEXT + 1) if d < len(words)]
            for k in range(DIMENSIONS):
                own = index[k][words].astype(np.float64)
                around = np.zeros(len(words))
                for d, same in near:
                    around[d:] += own[:-d] * same
                    around[:-d] += own[d:] * same
                total[k] += np.bincount(words, around, BUCKETS)
    used = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), *(pa.array(total[k, used]) for k in range(DIMENSIONS))],
        ["bucket", *(f"d{k}" for k in range(DIMENSIONS))],
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, from every text of the corpus (2 MB for any corpus)."""
    names = [f"d{k}" for k in range(DIMENSIONS)]
    parts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _sum_contexts, "bucket long, " + ", ".join(f"{n} double" for n in names)
    )
    sums = parts.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    vectors[sums["bucket"]] = sums[names]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1e-9) + index_vectors() / np.sqrt(NONZEROS)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Damped mean word vector of each text; zeros for texts without words."""
    pooled = np.zeros((len(texts), DIMENSIONS))
    for at, part in zip(range(0, len(texts), BATCH_TEXTS), _parts(texts)):
        words, counts = _words(part)
        text = np.repeat(np.arange(len(counts)), counts)
        for k in range(DIMENSIONS):
            sums = np.bincount(text, vectors[:, k][words], len(counts))
            pooled[at : at + len(counts), k] = sums / (counts + SHORT_TEXT)
    return pooled


class QualityNetwork:
    """Two layers with a calibrated probability; fitted with Adam on the driver."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60) -> None:
        rng = np.random.default_rng(11)
        self.prior = float((y.sum() + 1) / (len(y) + 2))
        self.temperature = 1.0
        self.layers: list[np.ndarray] = []
        if len(set(y.tolist())) < 2:
            return
        order = rng.permutation(len(y))
        aside, used = order[: max(1, len(y) // 5)], order[max(1, len(y) // 5) :]
        self.mean, self.scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
        wide = x.shape[1]
        self.layers = [
            rng.normal(0, np.sqrt(2 / wide), (wide, HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)),
            np.zeros(1),
        ]
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        step = 0
        for _ in range(epochs):
            shuffled = rng.permutation(used)
            for at in range(0, len(shuffled), 256):
                rows, step = shuffled[at : at + 256], step + 1
                for i, g in enumerate(self._gradients(x[rows], y[rows])):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                    self.layers[i] = self.layers[i] - 0.003 * change
        logits, truth = self._logits(x[aside]), y[aside]
        choices = np.geomspace(0.25, 8, 60)
        loss = [np.mean(np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)) for t in choices]
        self.temperature = float(choices[int(np.argmin(loss))])

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        z = (x - self.mean) / self.scale
        hidden = np.maximum(z @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[:, None]) / len(y)
        back = (error @ w2.T) * (hidden > 0)
        return [z.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(axis=0)]

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; without both labels to learn from, their smoothed share."""
        if not self.layers:
            return np.full(len(x), self.prior)
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -30, 30)))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_scores(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[Column, bool]:
    """Probability that a document is of good quality, and whether there was anything to learn it from.

    Word vectors come from all ``docs``. The network learns from about ``most``
    labelled documents, chosen by a hash of their ids, and from none that is
    held out; a repeated id counts once. NULL texts count as empty and get a
    score too. Without documents of both labels, all scores are equal.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))

    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(texts, vectors.value)), pa.list_(pa.float64()))

    known = labels.where("quality in (0, 1)").where(~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The share of ids that gives about ``most``; so few ids go to every task, and no text is shuffled.
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    vectors_of = texts.select("doc_id", "quality", pooled("text").alias("x"))
    sample = vectors_of.groupBy("doc_id").agg(F.min("x").alias("x"), F.min("quality").alias("quality")).orderBy("doc_id").toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(-1, DIMENSIONS)
    fitted = QualityNetwork(x, sample["quality"].to_numpy(float))
    network = context.broadcast(fitted)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.probability(pool(texts, vectors.value)))

    return score(F.coalesce("text", F.lit(""))), bool(fitted.layers)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``ACCEPTED`` up)."""
    score, _ = fit_scores(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    NULL and empty texts are scored like others. All documents stay if the
    labels don't tell good from bad, as when there are none or all are equal.
    """
    score, learnt = fit_scores(docs, labels)
    return docs.where(score >= ACCEPTED) if learnt else docs
