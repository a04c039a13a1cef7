"""Boosted-tree model of the reorder label.

The model reads four features that take few values: counts of five orders,
shares of them, and whole days. However many pairs there are, they hold few
different combinations. Spark counts the rows of each, by label, in one
aggregation, and a fit is a task over these counts. The many fits of a search
are tasks of one job, each with its own copy of the counts.

A missing value (a NULL minimum gap) enters as ``MISSING = -1.0``, below every
real value (gaps and counts are never negative): a split can always tell
"missing" from 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketlens.functions.boosting import Trees, fit_trees, ranking_area
from basketlens.operators.evaluation import roc_auc
from basketlens.operators.sampling import stratified_folds, undersample
from basketlens.schemas import MODEL_FEATURES
from basketlens.session import scratch_path
from basketlens.sources.fs import path_exists

BOOSTED = "boosted_trees"
UNDERSAMPLED = "undersampled_boosted_trees"
CANDIDATES = (BOOSTED, UNDERSAMPLED)
MISSING = -1.0
MOST_COMBINATIONS = 5_000_000  # about 500 MB in a fit; features of many values must be rounded first
FITS_AT_ONCE = 64  # fits whose results are stored together
RESULTS = "candidate string, fold int, n_validation bigint, auc double"
NODES = "tree int, node int, feature string, threshold double, value double, gain double"


@dataclass(frozen=True)
class BoostingParams:
    """Binary logistic boosting: 100 trees of depth 5 with learning rate 0.1."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 256  # split points tried for a feature
    min_gain: float = 0.0  # least gain of a split
    leaf_penalty: float = 1.0
    least_weight: float = 1.0  # least sum of p * (1 - p) over the rows of a child
    seed: int = 42
    features: Sequence[str] = field(default_factory=lambda: tuple(MODEL_FEATURES))


def feature_array(cols: Sequence[str] = MODEL_FEATURES) -> Column:
    """The feature values as ``array<double>`` in model order; NULL becomes NaN."""
    return F.array(
        *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols]
    )


def _filled(name: str) -> Column:
    value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    return F.coalesce(value, F.lit(MISSING))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: its trees and the features that they read, in order."""

    trees: Trees
    features: tuple[str, ...]

    @classmethod
    def from_nodes(cls, nodes: DataFrame, features: Sequence[str]) -> BoostedTrees:
        """The model whose nodes a table lists (``NODES``, a few thousand rows)."""
        rows = nodes.select("tree", "node", "feature", "threshold", "value", "gain").toPandas().sort_values(["tree", "node"])
        many = rows["tree"].nunique()  # none if there was nothing to fit
        shape = (many, len(rows) // max(many, 1))
        place = rows["feature"].map({name: i for i, name in enumerate(features)}).fillna(-1).astype(int)
        arrays = [c.to_numpy().reshape(shape) for c in (place, rows["threshold"], rows["value"], rows["gain"])]
        return cls(Trees(*arrays), tuple(features))

    def nodes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(_node_table(self.trees, self.features), NODES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a table of its nodes; each names the features in order."""
        listed = F.array(*map(F.lit, self.features))
        self.nodes(spark).withColumn("features", listed).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        stored = spark.read.parquet(path)
        return cls.from_nodes(stored, stored.select("features").first()["features"])


def _node_table(trees: Trees, features: Sequence[str]) -> pd.DataFrame:
    many, nodes = trees.feature.shape
    names = np.array([*features, None], object)
    return pd.DataFrame(
        {
            "tree": np.repeat(np.arange(many), nodes),
            "node": np.tile(np.arange(nodes), many),
            "feature": names[trees.feature.ravel()],
            "threshold": trees.threshold.ravel(),
            "value": trees.value.ravel(),
            "gain": trees.gain.ravel(),
        }
    )


def combination_counts(rows: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()) -> DataFrame:
    """``n_rows`` and ``n_positive`` of each combination of feature values, stored.

    Missing values are filled in. Rows without a label don't count.
    """
    given = rows.where(F.col(label).isNotNull()).select(*by, F.col(label).alias("_y"), *[_filled(c).alias(c) for c in features])
    counts = given.groupBy(*by, *features).agg(F.count("*").alias("n_rows"), F.count_if(F.col("_y") == 1).alias("n_positive"))
    path = scratch_path(rows.sparkSession, "combinations")
    counts.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    n = stored.count()
    if n > MOST_COMBINATIONS:
        raise ValueError(f"{n} combinations of feature values are too many for one fit; round the features")
    return stored


def _arrays(rows: pd.DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, positive rows and all rows, in an order of their own."""
    rows = rows.groupby(list(features), sort=True, as_index=False)[["n_positive", "n_rows"]].sum()
    return rows[list(features)].to_numpy(float), rows["n_positive"].to_numpy(float), rows["n_rows"].to_numpy(float)


def _equal_classes(positive: np.ndarray, rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw as many rows of the larger class, without replacement, as the smaller one has."""
    classes = [rows - positive, positive]
    larger = int(positive.sum() > (rows - positive).sum())
    counts = classes[larger].astype(np.int64)
    order = np.random.default_rng(seed).permutation(len(counts))
    # Rows to draw, spread over the combinations one after another.
    left, wanted, drawn = counts.sum(), int(classes[1 - larger].sum()), np.zeros(len(counts))
    rng = np.random.default_rng(seed)
    for i in order:
        left -= counts[i]
        drawn[i] = _draw(rng, counts[i], left, wanted)
        wanted -= int(drawn[i])
    classes[larger] = drawn
    return classes[1], classes[0] + classes[1]


def _draw(rng: np.random.Generator, good: int, other: int, sample: int) -> int:
    return int(rng.hypergeometric(good, other, sample)) if good and sample else 0


def fit_boosted_trees(train: DataFrame, params: BoostingParams = BoostingParams(), label: str = "y") -> BoostedTrees:
    """Fit boosted trees on ``train``: count its combinations, then fit them in a task."""
    counts = combination_counts(train, params.features, label)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return _node_table(fit_trees(*_arrays(rows, params.features), params), params.features)

    return BoostedTrees.from_nodes(counts.groupBy().applyInPandas(fit, NODES), params.features)


def fit_candidate(
    train: DataFrame,
    sampled: bool = False,
    params: BoostingParams = BoostingParams(),
    label: str = "y",
    keys: Sequence[str] = ("user_id", "product_id"),
) -> BoostedTrees:
    """Fit, optionally after cutting the majority class; scoring never samples."""
    return fit_boosted_trees(undersample(train, label, keys, params.seed) if sampled else train, params, label)


def predict_proba(model: BoostedTrees, df: DataFrame, out: str = "probability") -> DataFrame:
    """``df`` plus the positive-class probability as a double column ``out``."""
    sent = df.sparkSession.sparkContext.broadcast(model.trees)

    @F.arrow_udf(DoubleType())
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(sent.value.probability(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    return df.withColumn(out, score(*[_filled(c) for c in model.features]))


def feature_importance(model: BoostedTrees, spark: SparkSession) -> DataFrame:
    """``(feature, importance, rank)``: each feature's share of all splits' gain, largest first.

    Ties are ranked by feature name.
    """
    split = model.trees.feature >= 0
    gains = np.bincount(model.trees.feature[split], model.trees.gain[split], len(model.features))
    total = gains.sum()
    rows = sorted(((c, float(g / total) if total else 0.0) for c, g in zip(model.features, gains)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)], "feature string, importance double, rank int")


def tree_summary(model: BoostedTrees, spark: SparkSession) -> DataFrame:
    """One row per fitted tree: index, total gain of its splits, node count and depth."""
    rows = []
    for i, (feature, gain) in enumerate(zip(model.trees.feature, model.trees.gain)):
        inner = np.flatnonzero(feature >= 0)
        depth = int(inner.max() + 1).bit_length() if len(inner) else 0
        rows.append((i, float(gain.sum()), 2 * len(inner) + 1, depth))
    return spark.createDataFrame(rows, "tree int, gain double, num_nodes int, depth int")


def majority_baseline(train: DataFrame, test: DataFrame, label: str = "y") -> DataFrame:
    """The constant model predicting the most frequent training class.

    One row ``(majority_class, positive_probability, auc_test)``. A tie goes
    to class 0. The ROC area of a constant score is 0.5 when the test side
    has both classes, else NULL.
    """
    counts = train.agg(
        F.count_if(F.col(label) == 1).alias("_n1"), F.count_if(F.col(label) == 0).alias("_n0")
    )
    majority = counts.select(
        F.when(F.col("_n1") > F.col("_n0"), 1).otherwise(0).cast("int").alias("majority_class")
    ).withColumn("positive_probability", F.col("majority_class").cast("double"))
    scored = test.join(F.broadcast(majority), how="inner", on=F.lit(True))
    auc = roc_auc(scored, "positive_probability", label).select(F.col("auc").alias("auc_test"))
    return majority.join(auc, how="inner", on=F.lit(True))


def cross_validate(
    train: DataFrame,
    k: int = 5,
    params: BoostingParams = BoostingParams(),
    candidates: Sequence[str] | Mapping[str, tuple[bool, BoostingParams]] = CANDIDATES,
    label: str = "y",
    keys: Sequence[str] = ("user_id", "product_id"),
    path: str | None = None,
) -> DataFrame:
    """``(candidate, fold, n_validation, auc)`` for every candidate and fold.

    Folds are stratified by label. For an under-sampled candidate only the
    fitting rows are cut, to equal classes; validation folds are scored in full.
    ``candidates`` are names out of ``CANDIDATES``, fitted with ``params``, or
    a grid: a name for each pair of (under-sampled or not, settings).

    Each fit is a task. Results are added to the table at ``path`` as they come,
    and those that it holds already are not worked out again, so a search that
    was stopped goes on where it was.
    """
    if not isinstance(candidates, Mapping):
        candidates = {name: (name == UNDERSAMPLED, params) for name in candidates}
    spark = train.sparkSession
    path = path or scratch_path(spark, "cross-validation")
    done = set()
    if path_exists(spark, path):
        done = {(r.candidate, r.fold) for r in spark.read.schema(RESULTS).parquet(path).collect()}
    open_fits = [(c, f) for c in candidates for f in range(k) if (c, f) not in done]
    if open_fits:
        features = sorted({name for _, p in candidates.values() for name in p.features})
        folds = stratified_folds(train, label, keys, k, params.seed)
        counts = combination_counts(folds, features, label, ["fold"])
    for at in range(0, len(open_fits), FITS_AT_ONCE):
        fits = open_fits[at : at + FITS_AT_ONCE]
        _validation_areas(counts, fits, candidates).write.mode("append").parquet(path)
    wanted = F.col("candidate").isin(list(candidates)) & (F.col("fold") < k)
    return spark.read.schema(RESULTS).parquet(path).where(wanted)


def _validation_areas(counts: DataFrame, fits: list[tuple[str, int]], candidates: Mapping[str, tuple[bool, BoostingParams]]) -> DataFrame:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        candidate, fold = fits[key[0]]
        sampled, params = candidates[candidate]
        features, positive, total = _arrays(rows[rows["fold"] != fold], params.features)
        if sampled:
            positive, total = _equal_classes(positive, total, params.seed)
        trees = fit_trees(features, positive, total, params)
        features, positive, total = _arrays(rows[rows["fold"] == fold], params.features)
        area = ranking_area(trees.probability(features), positive, total)
        return pd.DataFrame({"candidate": [candidate], "fold": [fold], "n_validation": [int(total.sum())], "auc": [area]})

    every = counts.withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))))
    # Ranges of one fit each: a task per fit, also where the counts are few.
    return every.repartitionByRange(len(fits), "fit").groupBy("fit").applyInPandas(run, RESULTS)


def summarize_cv(cv: DataFrame) -> DataFrame:
    """``(candidate, mean_auc, std_auc, rank)``; rank 1 for the higher mean,
    ties going to the plain boosted trees."""
    s = cv.groupBy("candidate").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc")
    )
    prefer = F.when(F.col("candidate") == BOOSTED, 0).otherwise(1)
    w = Window.orderBy(F.col("mean_auc").desc_nulls_last(), prefer, F.col("candidate"))
    return s.withColumn("rank", F.row_number().over(w).cast("int"))
