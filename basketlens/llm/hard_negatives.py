"""Hard negatives for contrastive training, found by a vertical scan (BOND).

For an anchor, a positive is a near row of its own label, and a hard negative a
row of another label that scores almost as high as the positive. Both are the
best rows within a window of scores, and a task finds them without computing
all scores: it holds its rows column by column and reads the columns in the
order of the anchor's largest components. After every few columns, the least
and greatest value that the columns to come hold bound each row's final score,
and rows that can't be among the results leave the bitmap of candidates.

Anchors are sent to the tasks in blocks of fixed size, and each block scans all
rows twice, for the positives and then for the negatives.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.topk import quantized, usable

ANCHOR_BLOCK = 4096  # anchors sent to the tasks of one pass
COLUMNS_AT_ONCE = 8  # columns read between two looks at the candidates
LEAST = -(1 << 62)


def _columns(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors' components, one row of the result for each; missing ones are 0."""
    sizes = np.minimum(vectors.value_lengths().to_numpy(zero_copy_only=False), width)
    starts = vectors.offsets.to_numpy()[:-1]
    flat = np.append(vectors.values.to_numpy(zero_copy_only=False), 0)
    at = starts[None, :] + np.arange(width)[:, None]
    return flat[np.where(np.arange(width)[:, None] < sizes, at, len(flat) - 1)]


def scan_windows(
    columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, low: np.ndarray, high: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows among ``candidates`` that can be in the ``k`` best of a window of scores, and their scores.

    Window i takes scores from ``low[i]`` to ``high[i]``; ``floor[i]`` is a
    score that k rows of it are known to reach. Rows that are out of every
    window, or below k others in it, are left out as soon as that is certain.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    order = order[anchor[order] != 0]
    least, most = columns.min(axis=1), columns.max(axis=1)
    ends = np.sort(np.stack([anchor * least, anchor * most]), axis=0)[:, order]
    to_come = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
    scores, floor = np.zeros(len(candidates), np.int64), np.maximum(low, floor)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        part = order[at : at + COLUMNS_AT_ONCE]
        scores += anchor[part] @ columns[part][:, candidates]
        below, above = scores + to_come[:, min(at + COLUMNS_AT_ONCE, len(order))][:, None]
        keep = np.zeros(len(candidates), bool)
        for i in range(len(low)):
            sure = below[(below >= low[i]) & (above <= high[i])]
            if len(sure) >= k:
                floor[i] = max(floor[i], np.partition(sure, len(sure) - k)[len(sure) - k])
            keep |= (above >= floor[i]) & (below <= high[i])
        if not keep.all():
            candidates, scores = candidates[keep], scores[keep]
        if not len(candidates):
            break
    return candidates, scores


def _scan(sent, k: int, same_label: bool):
    """A function for ``mapInArrow``: the best rows of each anchor's windows in a partition."""

    def scan(batches):
        anchors, width = sent.value
        best = [[(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows] for *_, windows in anchors]
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(ids):
                continue
            columns = _columns(batch.column(2), width)
            of_label = {label: np.flatnonzero((labels == label) == same_label) for label in {a[1] for a in anchors}}
            for (anchor_id, label, vector, windows), found in zip(anchors, best):
                low, high = np.array(windows, np.int64).reshape(-1, 2).T
                floor = np.array([scores[-1] if len(scores) == k else LEAST for scores, _ in found], np.int64)
                candidates = of_label[label]
                rows, scores = scan_windows(columns, vector, candidates[ids[candidates] != anchor_id], low, high, floor, k)
                rows = ids[rows]
                for i in range(len(low)) if len(rows) else ():
                    inside = (scores >= low[i]) & (scores <= high[i])
                    s, r = np.append(found[i][0], scores[inside]), np.append(found[i][1], rows[inside])
                    order = np.lexsort((r, -s))[:k]
                    found[i] = s[order], r[order]
        out = [
            (anchor[0], window[1], row, score)
            for anchor, found in zip(anchors, best)
            for window, (scores, rows) in zip(anchor[3], found)
            for score, row in zip(scores.tolist(), rows.tolist())
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["anchor_id", "high", "vec_id", "score"]
        )

    return scan


def _best(rows: DataFrame, anchors: list, width: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, high, rank, vec_id, score): the ``k`` best rows of each anchor and window."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, width))
    found = rows.mapInArrow(_scan(sent, k, same_label), "anchor_id long, high long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """The best negatives of each anchor and positive.

    ``vectors`` has (vec_id, embedding, label); ``is_anchor`` selects anchors.
    Scores are inner products of the components' floor(256 * x). An anchor's
    positives are its best other rows of the same label; for each of them, the
    negatives are the best rows of other labels that score at least
    ``least_percent`` percent of the positive's score, and no more than it. All
    are returned if there are fewer. Higher scores come first, ties by vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score and positive_rank. Rows without an id or a label, and vectors
    that are NULL or have a component that is NULL or not finite, take no part.
    Repeated rows count as often as they occur, but are one anchor; of anchors
    that share an id, the one with the smallest label and vector counts.
    Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    fit = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), quantized(F.col("embedding")).alias("v")]
    rows = fit.select(*columns)
    asked = fit.where(is_anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("own"))
    asked = stored(asked.select("vec_id", "own.*"), "anchors")
    size = asked.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks, width = max(1, -(-size[0] // ANCHOR_BLOCK)), size[1] or 0

    parts = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        vector = {r.vec_id: np.array([*r.v, *[0] * (width - len(r.v))], np.int64) for r in own}
        everything = [(LEAST, -LEAST)]
        near = _best(rows, [(r.vec_id, r.label, vector[r.vec_id], everything) for r in own], width, positives, True)
        near = stored(near.drop("high"), "positives")
        windows = defaultdict(list)
        for r in near.select("anchor_id", "score").distinct().collect():
            if r.score >= 0:  # below 0, no score is both in reach of the positive's and not above it
                windows[r.anchor_id].append((-(-least_percent * r.score // 100), r.score))
        anchors = [(r.vec_id, r.label, vector[r.vec_id], windows[r.vec_id]) for r in own if r.vec_id in windows]
        found = _best(rows, anchors, width, negatives, False)
        hits = found.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("positive_rank"))
        result = pairs.join(hits, ["anchor_id", "positive_score"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank"
        )
        parts.append(stored(result, "hard-negatives") if blocks > 1 else result)
    return reduce(DataFrame.unionByName, parts)
