"""ROC curve and area for a score against a binary label.

Scores are first collapsed to one row per distinct score (a map-side
combined aggregate), then running sums over the scores in descending
order are computed in parallel buckets. Ties count half in the area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ranking import running_sums
from basketlens.session import checkpoint_dir


def _score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Positive and negative rows per distinct score, checkpointed.

    The bucket boundaries of the running sums are computed eagerly from
    these counts; checkpointing them (to the session's checkpoint folder)
    means the scored input is computed once, not once per pass.
    """
    counts = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    checkpoint_dir(df.sparkSession)
    return counts.checkpoint(eager=True)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("N"),
    )


def roc_curve(df: DataFrame, score: str, label: str = "y") -> DataFrame:
    """``(threshold, fpr, tpr)``: one point per distinct score plus the origin.

    For a threshold ``t``, ``tpr`` and ``fpr`` are the shares of positive and
    negative rows with score >= ``t``; NULL when a class is absent. The
    origin has a NULL threshold.
    """
    counts = _score_counts(df, score, label)
    cum = running_sums(counts, "_s", ["pos", "neg"], descending=True)
    totals = _totals(counts)
    points = cum.join(F.broadcast(totals), how="inner", on=F.lit(True)).select(
        F.col("_s").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return points.unionByName(origin)


def roc_auc(df: DataFrame, score: str, label: str = "y") -> DataFrame:
    """One row ``(auc, n_pos, n_neg)``; ``auc`` is NULL when a class is absent.

    ``auc = sum_s pos(s) * (negatives below s + neg(s) / 2) / (P * N)``.
    """
    counts = _score_counts(df, score, label)
    cum = running_sums(counts, "_s", ["neg"], descending=True)
    totals = _totals(counts)
    # cum_neg counts negatives with score >= s, so negatives below s = N - cum_neg.
    area = cum.join(F.broadcast(totals), how="inner", on=F.lit(True)).agg(
        F.sum(
            F.col("pos").cast("double")
            * ((F.col("N") - F.col("cum_neg")).cast("double") + F.col("neg") / 2.0)
        ).alias("_area")
    )
    return area.join(totals, how="inner", on=F.lit(True)).select(
        F.when(
            (F.col("P") > 0) & (F.col("N") > 0),
            F.coalesce(F.col("_area"), F.lit(0.0)) / (F.col("P").cast("double") * F.col("N")),
        ).alias("auc"),
        F.col("P").alias("n_pos"),
        F.col("N").alias("n_neg"),
    )
