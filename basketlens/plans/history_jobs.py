"""Jobs over the order history: each takes ``(spark, folder)`` and returns a
lazy DataFrame built from the delivered tables in ``folder``.

These are the named entry points a scheduler or notebook calls; the
logic lives in ``basketlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import history as H
from basketlens.operators.cleaning import TRAIN
from basketlens.operators.selection import drop_features, preview, sort_rows
from basketlens.operators.selection import filter_subset as _filter_subset
from basketlens.operators.history import PreparedHistory
from basketlens.operators.model import feature_array
from basketlens.sources.tables import read_history, read_table


def prepared(spark: SparkSession, folder: str) -> PreparedHistory:
    return PreparedHistory.of(read_history(spark, folder))


def feature_table(spark: SparkSession, folder: str, labeled_only: bool = False) -> DataFrame:
    """The labelled feature table over the tables in ``folder``."""
    return H.reorder_features(prepared(spark, folder), labeled_only=labeled_only)


def labeled_reorder_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of users whose last order is a train order only."""
    return feature_table(spark, folder, labeled_only=True)


def prior_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return H.prior_purchases(prepared(spark, folder))


def train_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return H.train_pairs(prepared(spark, folder))


def reorder_label(spark: SparkSession, folder: str) -> DataFrame:
    return H.reorder_label(prepared(spark, folder))


def attach_recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return H.attach_recent_orders(prepared(spark, folder))


def bought_flags(spark: SparkSession, folder: str) -> DataFrame:
    return H.bought_flags(prepared(spark, folder))


def user_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return H.user_last_order(prepared(spark, folder))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return H.candidate_pairs(prepared(spark, folder))


def total_buy(spark: SparkSession, folder: str) -> DataFrame:
    return H.total_buy(prepared(spark, folder))


def total_buy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return H.total_buy_ratio(prepared(spark, folder))


def first_purchase_recency(spark: SparkSession, folder: str) -> DataFrame:
    return H.first_purchase_recency(prepared(spark, folder))


def ratio_by_chance(spark: SparkSession, folder: str) -> DataFrame:
    return H.ratio_by_chance(prepared(spark, folder))


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    return H.recency_rank(prepared(spark, folder))


def recent_order_slots(spark: SparkSession, folder: str) -> DataFrame:
    return H.recent_order_slots(prepared(spark, folder))


def recent_orders_wide(spark: SparkSession, folder: str) -> DataFrame:
    return H.recent_orders_wide(prepared(spark, folder)).drop("order_anchor", "has_train")


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return H.purchase_gaps(prepared(spark, folder))


def tail_gap(spark: SparkSession, folder: str) -> DataFrame:
    return H.tail_gap(prepared(spark, folder))


def gap_max(spark: SparkSession, folder: str) -> DataFrame:
    return H.gap_max_feature(prepared(spark, folder))


def gap_min(spark: SparkSession, folder: str) -> DataFrame:
    return H.gap_min_feature(prepared(spark, folder))


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    return H.pair_keys(prepared(spark, folder))


def sort_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with ``position``: their 1-based place by (user_id, product_id)."""
    return sort_rows(feature_table(spark, folder), ("user_id", "product_id"), "position")


def preview_features(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` feature rows with the smallest (user_id, product_id).

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps
    ``n`` rows), not a full sort.
    """
    return preview(feature_table(spark, folder), ("user_id", "product_id"), n)


def filter_subset(
    spark: SparkSession, folder: str, value: str = TRAIN, column: str = "eval_set"
) -> DataFrame:
    """Rows of the order table whose normalised ``eval_set`` equals ``value``, unchanged."""
    return _filter_subset(read_table(spark, folder, "user_orders"), column, value)


def drop_redundant_feature(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table without ``total_buy_ratio_n5`` (a multiple of ``total_buy_n5``)."""
    return drop_features(feature_table(spark, folder), ["total_buy_ratio_n5"])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """``label`` and the model's feature list (NULL minimum as NaN) per pair."""
    f = feature_table(spark, folder)
    return f.select("user_id", "product_id", F.col("y").alias("label"), feature_array().alias("features"))
