"""The flagship job: build, store and export the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.history_jobs import feature_table
from basketlens.session import scratch_path
from basketlens.sources.sinks import export_csv, materialize, read_features, write_table


def build_reorder_features(
    spark: SparkSession, folder: str, out: str | None = None, labeled_only: bool = False
) -> DataFrame:
    """Build the feature table from ``folder``, store it as Parquet under
    ``out/features`` and export it as CSV under ``out/features_csv``.

    Returns the stored table read back. ``out`` defaults to a fresh folder
    under the session's checkpoint folder.
    """
    out = out or scratch_path(spark, "reorder-features")
    features = feature_table(spark, folder, labeled_only=labeled_only)
    write_table(features, f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    export_csv(stored, f"{out}/features_csv")
    return stored


def export_features_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the feature table as a CSV folder and read it back with the fixed schema."""
    out = out or scratch_path(spark, "features-csv")
    export_csv(feature_table(spark, folder), out)
    return read_features(spark, out)


def read_features_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read an exported feature CSV folder (exported here first from ``folder``)."""
    out = out or scratch_path(spark, "features-csv")
    export_csv(feature_table(spark, folder), out)
    return read_features(spark, out)


def materialize_table(
    spark: SparkSession, folder: str, name: str = "reorder_features", schema: str = "derived"
) -> DataFrame:
    """Publish the feature table as ``derived.<name>`` and a view; rerunning replaces it."""
    return materialize(feature_table(spark, folder), name, schema, view=True)
