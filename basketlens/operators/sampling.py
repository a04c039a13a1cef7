"""Holdout split, under-sampling and stratified folds, all hash based.

Each decision depends only on the seed and the row's key columns, so it
is the same for any partitioning and survives retried tasks. Exact
counts (equal class sizes, fold sizes within one) come from a global
rank by hash inside each class, computed in parallel buckets
(``basketlens.functions.ranking.hash_rank``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.hashing import HASH_RANGE, seeded_hash
from basketlens.functions.ranking import hash_rank_with_counts

PAIR_KEYS = ("user_id", "product_id")


def holdout_split(
    df: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    test_size: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` = 'test' for a ``test_size`` share of rows, else 'train'.

    Not stratified. With ``keys=("user_id",)`` all rows of a user fall on
    the same side.
    """
    purpose = "holdout:" + ",".join(keys)
    h = seeded_hash(seed, purpose, *keys)
    threshold = int(round(test_size * HASH_RANGE))
    return df.withColumn("split", F.when(h < F.lit(threshold), "test").otherwise("train"))


def _class_rank(df: DataFrame, label: str, keys: Sequence[str], seed: int, purpose: str):
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, *keys))
    ranked, counts = hash_rank_with_counts(hashed, [label], "_h", list(keys), name="_rank")
    return ranked.drop("_h"), counts


def undersample(
    df: DataFrame, label: str = "y", keys: Sequence[str] = PAIR_KEYS, seed: int = 42
) -> DataFrame:
    """Keep every minority row and exactly as many majority rows, without replacement.

    The minority is the class with fewer rows (a class with no rows has 0,
    so the output is empty then). Majority rows are taken by seeded hash order.
    Class sizes come from the rank's own per-bucket counts (a small table).
    """
    ranked, counts = _class_rank(df, label, keys, seed, "undersample")
    sizes = counts.agg(
        F.least(
            F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("_n"))), F.lit(0)),
            F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("_n"))), F.lit(0)),
        ).alias("_keep")
    )
    return (
        ranked.join(F.broadcast(sizes), how="inner", on=F.lit(True))
        .where(F.col(label).isin(0, 1) & (F.col("_rank") <= F.col("_keep")))
        .drop("_rank", "_keep")
    )


def stratified_folds(
    df: DataFrame,
    label: str = "y",
    keys: Sequence[str] = PAIR_KEYS,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``; within each class fold sizes differ by at most one."""
    ranked, _ = _class_rank(df, label, keys, seed, "folds")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")
