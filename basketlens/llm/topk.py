"""Exact top-k search by inner product, scored term by term.

Queries are taken in blocks of fixed size; each block scans all rows once. A
task turns its rows into postings, one list per vector component (term), and
adds every query's weighted postings to a dense array of scores. It keeps the
k best rows per query, and the lists of all tasks are merged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

SCALE = 256
QUERY_BLOCK = 8192  # queries sent to the tasks of one pass
SCORED_AT_ONCE = 256  # queries whose dense scores a task holds at a time


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Whole numbers floor(scale * x) of a vector's components, computed in double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows as integers, cut or filled with zeros to ``width`` components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[rows[column < width], column[column < width]] = flat[column < width]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids; ``ids`` ascend, so ties go to smaller ones."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        ties = np.flatnonzero(scores == least)[: k - len(above)]
        chosen = np.concatenate([above, ties])
        scores, ids = scores[chosen], ids[chosen]
    return scores, ids


def _search(queries, k: int):
    """A function for ``mapInArrow`` that finds each query's best rows in a partition."""

    def scan(batches):
        query_ids, weights = queries.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], _matrix(batch.column(1), weights.shape[1])[order]
            postings = [(t, at := np.flatnonzero(column), column[at]) for t, column in enumerate(rows.T)]
            for at in range(0, len(query_ids), SCORED_AT_ONCE):
                part = weights[at : at + SCORED_AT_ONCE]
                scores = np.zeros((len(part), len(ids)), np.int64)
                for term, where, weight in postings:
                    asking = np.flatnonzero(part[:, term])
                    if len(asking) == len(part) and len(where) == len(ids):
                        scores += part[:, term, None] * weight
                    else:
                        scores[np.ix_(asking, where)] += part[asking, term, None] * weight
                for i, row in enumerate(scores):
                    others = ids != query_ids[at + i]
                    top, own = _best(row[others], ids[others], k)
                    if at + i in best:
                        top, own = np.concatenate([best[at + i][0], top]), np.concatenate([best[at + i][1], own])
                        order = np.lexsort((own, -top))[:k]
                        top, own = top[order], own[order]
                    best[at + i] = top, own
        if best:
            counts = [len(own) for _, own in best.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_ids[list(best)], counts), pa.int64()),
                    pa.array(np.concatenate([own for _, own in best.values()]), pa.int64()),
                    pa.array(np.concatenate([top for top, _ in best.values()]), pa.int64()),
                ],
                ["query_id", "vec_id", "score"],
            )

    return scan


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other rows.

    Both tables have (vec_id, embedding). Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id, and a query with fewer
    rows to choose from gets them all. Rows with a NULL id, a NULL vector or a
    component that is NULL or not finite take no part. Shorter vectors count
    as filled up with zeros.
    """
    spark = vectors.sparkSession
    clean = lambda t: t.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), quantized(F.col("embedding")).alias("v")
    )
    rows, asked = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    size = asked.agg(F.count("*"), F.max(F.size("v"))).first()
    passes = max(1, -(-size[0] // QUERY_BLOCK))
    parts = []
    for block in range(passes):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == block).toArrow()
        weights = _matrix(own.column(1).combine_chunks(), size[1] or 0)
        sent = spark.sparkContext.broadcast((own.column(0).to_numpy(), weights))
        found = rows.mapInArrow(_search(sent, k), "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        best = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        parts.append(stored(best, "top-k") if passes > 1 else best)
    return reduce(DataFrame.unionByName, parts)


def nearest_to_every_fiftieth(vectors: DataFrame, k: int = 5) -> DataFrame:
    """``top_k`` for the rows whose vec_id is divisible by 50, against all rows."""
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k)
