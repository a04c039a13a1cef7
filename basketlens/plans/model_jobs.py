"""Model jobs: search, train, save, reload, score and evaluate.

Every job takes ``(spark, folder)``. Fitted models and result tables are
stored under ``<checkpoint folder>/models/<input fingerprint>/``; the
fingerprint is derived from the input file list, so a changed input gets
a fresh store. The search-and-refit step is idempotent: once its results
and model are stored, later jobs over the same input reload them instead
of fitting again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean, pstdev
from urllib.parse import unquote

import basketlens

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.keys import pair_key
from basketlens.operators import model as M
from basketlens.operators.evaluation import roc_auc
from basketlens.operators.sampling import holdout_split, undersample
from basketlens.plans.history_jobs import feature_table
from basketlens.session import checkpoint_dir
from basketlens.sources.fs import list_dir, path_exists
from basketlens.sources.tables import read_table
from basketlens.sources.sinks import stored, write_table

KEYS = ["user_id", "product_id"]


def model_store(spark: SparkSession, folder: str) -> str:
    """The store folder for models and results derived from ``folder``.

    Keyed by a fingerprint of the files beside and among the input files
    (path, size, modification time), the package version and the boosting
    settings, so a rewritten input or a new version gets a fresh store. Code
    changed under the same version keeps the old one. Each folder is listed
    once, however many files it holds.
    """
    entries = [basketlens.__version__, repr(M.BoostingParams())]
    tables = ("user_orders", "order_products__prior", "order_products__train")
    files = [name for table in tables for name in read_table(spark, folder, table).inputFiles()]
    for parent in sorted({unquote(name.rsplit("/", 1)[0]) for name in files}):
        entries += sorted(f"{e.path}:{e.size}:{e.modified}" for e in list_dir(spark, parent) if not e.is_dir)
    digest = hashlib.sha1("\n".join(entries).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/models/{digest}"


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, label and model features of every pair, built once per input and kept in its store.

    A job reads them for folds, fits, scores and areas, without going through
    the order history each time.
    """
    path = f"{model_store(spark, folder)}/features"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(feature_table(spark, folder).select(*KEYS, "y", *M.BoostingParams().features), path)
    return spark.read.parquet(path)


def split_features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train side, test side) of the seeded 70/30 split of the feature table."""
    f = holdout_split(stored_features(spark, folder))
    return (
        f.where(F.col("split") == "train").drop("split"),
        f.where(F.col("split") == "test").drop("split"),
    )


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted trees (100 trees, depth 5, rate 0.1) on the training side.

    Returns one row per fitted tree: index, total gain, node count and depth.
    """
    train, _ = split_features(spark, folder)
    return M.tree_summary(M.fit_boosted_trees(train), spark)


def fit_sampled_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit after under-sampling the training side; score the untouched test side.

    Rows: ``stage`` 'fitting' (the sampled rows the trees saw) and 'scoring'
    (every test row), with row and positive counts and, for scoring, the
    ROC area. The two classes are equal only in the fitting rows.
    """
    train, test = split_features(spark, folder)
    fitted_on = stored(undersample(train).select("y", *M.BoostingParams().features), "sampled-rows")
    model = M.fit_boosted_trees(fitted_on)
    scored = M.predict_proba(model, test)
    area = roc_auc(scored, "probability").first()
    fit_counts = fitted_on.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p")).first()
    rows = [
        ("fitting", int(fit_counts["n"]), int(fit_counts["p"] or 0), None),
        ("scoring", int(area["n_pos"] + area["n_neg"]), int(area["n_pos"]), area["auc"]),
    ]
    return spark.createDataFrame(rows, "stage string, n_rows bigint, n_positive bigint, auc double")


def fitted_candidate(spark: SparkSession, folder: str, candidate: str = M.BOOSTED) -> M.BoostedTrees:
    """``candidate`` fitted on the whole training side, stored once per input.

    Every job that needs this fit (the refit of the search winner, holdout
    predictions, importances) loads the same stored model, so their scores
    agree exactly.
    """
    path = f"{model_store(spark, folder)}/fitted/{candidate}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return M.BoostedTrees.load(spark, path)
    train, _ = split_features(spark, folder)
    model = M.fit_candidate(train, sampled=candidate == M.UNDERSAMPLED)
    model.save(spark, path)
    return M.BoostedTrees.load(spark, path)


def search_and_refit(spark: SparkSession, folder: str) -> str:
    """Cross-validate both candidates, store the per-fold table, refit the
    best candidate on the whole training side and record it. Returns the store.
    """
    store = model_store(spark, folder)
    if path_exists(spark, f"{store}/best_candidate/_SUCCESS"):
        return store
    train, _ = split_features(spark, folder)
    summary = M.summarize_cv(M.cross_validate(train, path=f"{store}/cv_results"))
    best = summary.where(F.col("rank") == 1).select("candidate")
    fitted_candidate(spark, folder, best.first()["candidate"])
    write_table(best.coalesce(1), f"{store}/best_candidate")
    return store


def load_best_model(spark: SparkSession, folder: str) -> M.BoostedTrees:
    """The model ``train_reorder_model`` chose and refit for this input, reloaded."""
    store = search_and_refit(spark, folder)
    best = spark.read.parquet(f"{store}/best_candidate").first()["candidate"]
    return M.BoostedTrees.load(spark, f"{store}/fitted/{best}")


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """``(candidate, fold, n_validation, auc)``: the stored cross-validation table."""
    store = search_and_refit(spark, folder)
    return spark.read.parquet(f"{store}/cv_results")


def train_reorder_model(spark: SparkSession, folder: str) -> DataFrame:
    """``(candidate, mean_auc, std_auc, rank)`` of the search; the best model is saved."""
    store = search_and_refit(spark, folder)
    return M.summarize_cv(spark.read.parquet(f"{store}/cv_results"))


def tune_model_settings(
    spark: SparkSession,
    folder: str,
    undersampled: Sequence[bool] = (False, True),
    max_depth: Sequence[int] = (3, 5),
    n_trees: Sequence[int] = (100,),
    learning_rate: Sequence[float] = (0.1,),
    min_gain: Sequence[float] = (0.0,),
) -> DataFrame:
    """Try every combination of the listed settings, and keep the best model.

    One row per combination with the mean and standard deviation of its ROC
    areas over five folds, and its rank: highest mean first, ties by not
    under-sampled, then the smaller settings. The best combination is fitted on
    the whole training side and saved, with these rows beside it, in the model
    store's ``tuned`` folder. A search that is stopped, or widened by more
    values, uses the results that are there.
    """
    names = ("undersampled", "max_depth", "n_trees", "learning_rate", "min_gain")
    values = product(
        sorted(set(map(bool, undersampled))),
        sorted(set(max_depth)),
        sorted(set(n_trees)),
        sorted({float(x) for x in learning_rate}),
        sorted({float(x) for x in min_gain}),
    )
    grid = {}
    for combination in values:
        settings = dict(zip(names, combination))
        label = ", ".join(f"{name}={value}" for name, value in settings.items())
        sampled = settings.pop("undersampled")
        grid[label] = (combination, sampled, replace(M.BoostingParams(), **settings))

    store = f"{model_store(spark, folder)}/tuned"
    train, _ = split_features(spark, folder)
    candidates = {label: (sampled, params) for label, (_, sampled, params) in grid.items()}
    areas: dict[str, list[float]] = {label: [] for label in grid}
    for r in M.cross_validate(train, candidates=candidates, path=f"{store}/folds").collect():
        if r.auc is not None:
            areas[r.candidate].append(r.auc)
    mean = {label: fmean(a) if a else None for label, a in areas.items()}
    best_first = sorted(grid, key=lambda label: (mean[label] is None, -(mean[label] or 0), grid[label][0]))

    _, sampled, params = grid[best_first[0]]
    M.fit_candidate(train, sampled, params).save(spark, f"{store}/model")
    rows = [
        (*grid[label][0], mean[label], pstdev(areas[label]) if areas[label] else None, place + 1)
        for place, label in enumerate(best_first)
    ]
    schema = "undersampled boolean, max_depth int, n_trees int, learning_rate double, min_gain double, mean_auc double, std_auc double, rank int"
    write_table(spark.createDataFrame(rows, schema).coalesce(1), f"{store}/results")
    return spark.read.parquet(f"{store}/results")


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area on the 30% holdout of the saved model and of the majority baseline.

    Writes the holdout probabilities with their keys next to the model.
    """
    store = search_and_refit(spark, folder)
    model = load_best_model(spark, folder)
    train, test = split_features(spark, folder)
    scored = M.predict_proba(model, test).select(*KEYS, "y", "probability")
    write_table(scored, f"{store}/holdout_probabilities")
    stored = spark.read.parquet(f"{store}/holdout_probabilities")
    model_auc = roc_auc(stored, "probability").select(
        F.lit("boosted_trees").alias("model"),
        "auc",
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
        F.col("n_pos").alias("n_positive"),
    )
    base = M.majority_baseline(train, test)
    base_scored = test.join(F.broadcast(base.select("positive_probability")), how="inner", on=F.lit(True))
    base_auc = roc_auc(base_scored, "positive_probability").select(
        F.lit("majority_baseline").alias("model"),
        "auc",
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
        F.col("n_pos").alias("n_positive"),
    )
    return model_auc.unionByName(base_auc)


def score_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with the saved model and store the scores."""
    store = search_and_refit(spark, folder)
    model = load_best_model(spark, folder)
    scored = M.predict_proba(model, stored_features(spark, folder)).select(
        *KEYS, pair_key().alias("up_pair"), "probability"
    )
    write_table(scored, f"{store}/pair_scores")
    return spark.read.parquet(f"{store}/pair_scores")


def predict_reorder_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class probability for each holdout pair."""
    _, test = split_features(spark, folder)
    model = fitted_candidate(spark, folder, M.BOOSTED)
    return M.predict_proba(model, test).select(*KEYS, "probability")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances of the four features in the holdout model, ranked."""
    return M.feature_importance(fitted_candidate(spark, folder, M.BOOSTED), spark)


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, reload and score the holdout twice: fitted and reloaded agree.

    The cross-validation table of the same input is saved beside the model.
    """
    train, test = split_features(spark, folder)
    model = M.fit_boosted_trees(train)
    store = search_and_refit(spark, folder)
    path = f"{store}/saved_boosted_trees"
    model.save(spark, path)
    write_table(spark.read.parquet(f"{store}/cv_results"), f"{store}/saved_boosted_trees_search")
    loaded = M.BoostedTrees.load(spark, path)
    both = M.predict_proba(loaded, M.predict_proba(model, test, "probability_fitted"), "probability_loaded")
    return both.select(*KEYS, "probability_fitted", "probability_loaded")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The majority-class constant model and its ROC area on the holdout."""
    train, test = split_features(spark, folder)
    return M.majority_baseline(train, test)
