"""Profiling jobs over the feature table, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import profiling as P
from basketlens.operators import sampling as S
from basketlens.operators.evaluation import roc_auc as _roc_auc
from basketlens.operators.evaluation import roc_curve as _roc_curve
from basketlens.plans.history_jobs import feature_table
from basketlens.schemas import FEATURE_COLUMNS, MODEL_FEATURES
from basketlens.sources.sinks import stored
from basketlens.sources.tables import read_table


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_counts(feature_table(spark, folder).select(*FEATURE_COLUMNS))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.row_counts(read_table(spark, folder, "user_orders"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_matrix(feature_table(spark, folder))


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return P.value_shares(feature_table(spark, folder), "y")


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts(feature_table(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_distinct_counts(feature_table(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.histogram(feature_table(spark, folder), "useritem_order_days_max_n5", bins=20)


def density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.density_histogram(feature_table(spark, folder), "order_ratio_by_chance_n5", bins=20)


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_histogram(feature_table(spark, folder), "useritem_order_days_min_n5", bins=50)


def label_rate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return P.label_rate_by_value(feature_table(spark, folder), "total_buy_n5")


def feature_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    return P.feature_label_rates(feature_table(spark, folder), MODEL_FEATURES)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.standardize(feature_table(spark, folder), MODEL_FEATURES)


def log1p_features(spark: SparkSession, folder: str) -> DataFrame:
    f = P.log1p_features(feature_table(spark, folder))
    return f.select(
        "user_id",
        "product_id",
        "useritem_order_days_max_n5",
        "useritem_order_days_min_n5",
        "useritem_order_days_max_n5_log1p",
        "useritem_order_days_min_n5_log1p",
    )


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return P.pca_projection(feature_table(spark, folder))


def _labelled_projection(features: DataFrame) -> DataFrame:
    """``y``, ``pc_1`` and ``pc_2`` of every row, stored: ranges and bins read them several times."""
    return stored(P.pca_projection(features, ["y"]), "projection")


def pca_class_histograms(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Per-class 50-bin histograms of ``pc_1`` and ``pc_2``, each class over its own range.

    Columns: component, y, bin, bin_lo, bin_hi, n.
    """
    proj = _labelled_projection(feature_table(spark, folder))
    parts = [
        P.class_histogram(proj, pc, "y", bins).select(F.lit(pc).alias("component"), "*")
        for pc in ("pc_1", "pc_2")
    ]
    return parts[0].unionByName(parts[1])


def pca_hexbin_counts(spark: SparkSession, folder: str, gridsize: int = 50) -> DataFrame:
    """Per-class hexagonal counts over (pc_1, pc_2): columns y, cx, cy, n."""
    return P.hexbin_counts(_labelled_projection(feature_table(spark, folder)), "pc_1", "pc_2", "y", gridsize)


def hexbin_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.hexbin_counts(
        feature_table(spark, folder),
        "useritem_order_days_max_n5",
        "order_ratio_by_chance_n5",
        "y",
        50,
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return _roc_curve(feature_table(spark, folder), "order_ratio_by_chance_n5", "y")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return _roc_auc(feature_table(spark, folder), "order_ratio_by_chance_n5", "y")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_table(spark, folder)
    return S.holdout_split(f).select("user_id", "product_id", "split")


def holdout_split_by_user(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_table(spark, folder)
    return S.holdout_split(f, keys=("user_id",)).select("user_id", "product_id", "split")


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The train side of the seeded 70/30 split of the feature table."""
    f = S.holdout_split(feature_table(spark, folder))
    return f.where(F.col("split") == "train").drop("split")


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    return S.undersample(training_rows(spark, folder)).select(*FEATURE_COLUMNS)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    folds = S.stratified_folds(training_rows(spark, folder))
    return folds.select("user_id", "product_id", "y", "fold")


def profile_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The exploration job: every profile of the feature table, stored.

    The feature table is built once and stored; each analysis (null counts,
    row counts, correlations, class balance, distinct counts, histograms,
    label rates, z-scores, PCA and per-class binning of the components) is
    computed from the stored table and written to ``out/<analysis>``.
    Returns ``(analysis, n_rows)`` for each table written.
    """
    from basketlens.session import scratch_path
    from basketlens.sources.sinks import write_table

    out = out or scratch_path(spark, "profile")
    write_table(feature_table(spark, folder), f"{out}/features")
    f = spark.read.parquet(f"{out}/features")
    labelled = stored(P.pca_projection(f, ["user_id", "product_id", "y"]), "projection")
    analyses = {
        "null_counts": P.null_counts(f),
        "row_counts": P.row_counts(read_table(spark, folder, "user_orders")),
        "correlation_matrix": P.correlation_matrix(f),
        "value_shares": P.value_shares(f, "y"),
        "distinct_counts": P.distinct_counts(f),
        "histogram_days_max": P.histogram(f, "useritem_order_days_max_n5", 20),
        "density_by_chance": P.density_histogram(f, "order_ratio_by_chance_n5", 20),
        "class_histogram_days_min": P.class_histogram(f, "useritem_order_days_min_n5", "y", 50),
        "feature_label_rates": P.feature_label_rates(f, MODEL_FEATURES),
        "standardized": P.standardize(f, MODEL_FEATURES),
        "pca_projection": labelled.drop("y"),
        "pca_class_histograms": P.class_histogram(labelled, "pc_1", "y", 50)
        .select(F.lit("pc_1").alias("component"), "*")
        .unionByName(
            P.class_histogram(labelled, "pc_2", "y", 50).select(F.lit("pc_2").alias("component"), "*")
        ),
        "pca_hexbin_counts": P.hexbin_counts(labelled, "pc_1", "pc_2", "y", 50),
    }
    report = []
    for name, df in analyses.items():
        write_table(df, f"{out}/{name}")
        report.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(report, "analysis string, n_rows bigint")
