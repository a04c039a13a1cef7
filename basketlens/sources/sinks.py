"""Writing and reading back derived tables: Parquet tables, CSV exports,
named tables and views.

All outputs go to a path the caller gives (or a fresh folder under the
session's shared checkpoint folder); nothing is written next to inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketlens import schemas
from basketlens.session import scratch_path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files as soon as the query has ended.

    Else they stay until the driver happens to collect garbage, so that a job
    of several steps can hold the shuffles of all of them on disk.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as Parquet at ``path`` (``mode``: overwrite, append, error)."""
    with shuffles_freed(df.sparkSession):
        df.write.mode(mode).option("compression", "zstd").parquet(path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` under the shared checkpoint folder and read it back.

    Cuts the lineage: what is built on the result survives lost executors
    without computing ``frame`` again.
    """
    path = scratch_path(frame.sparkSession, name)
    write_table(frame, path, "error")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def append_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Create the stored table or add to it. A rerun in append mode adds the rows again."""
    write_table(df, path, mode)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder: one header row per part file, NULL as an empty field.

    Empty strings are quoted (``""``) so they stay distinct from NULL.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feature CSV folder with the fixed feature schema.

    The pair key stays text (leading zeros kept), empty fields are NULL and
    the integer columns are integers; no types are guessed.
    """
    return (
        spark.read.schema(schemas.FEATURES)
        .option("header", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def materialize(
    df: DataFrame,
    name: str,
    schema: str = "derived",
    view: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Publish ``df`` as table ``<schema>.<name>`` (replacing earlier rows) and,
    optionally, as a temporary view ``name``. Returns the stored table.

    The schema (database) keeps derived results apart from raw tables. The
    data lives at ``path`` (default: ``<checkpoint folder>/tables/<schema>/<name>``),
    one location per name: publishing again overwrites it, and an existing
    folder never blocks the table's creation in a fresh catalog.
    """
    from basketlens.session import checkpoint_dir

    spark = df.sparkSession
    path = path or f"{checkpoint_dir(spark)}/tables/{schema}/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    qualified = f"`{schema}`.`{name}`"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(qualified)
    stored = spark.table(qualified)
    if view:
        stored.createOrReplaceTempView(name)
    return stored
