"""Storage jobs over the delivered order table, each ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import scratch_path
from basketlens.sources.csv_ingest import add_row_index as _add_row_index
from basketlens.sources.sinks import append_table as _append_table
from basketlens.sources.sinks import write_table
from basketlens.sources.tables import read_table


def add_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """The order table with ``index`` = 1..N by ascending ``order_id``."""
    return _add_row_index(read_table(spark, folder, "user_orders"), "order_id", "index")


def append_table(spark: SparkSession, folder: str, mode: str = "append") -> DataFrame:
    """Create a stored copy of the order table, load the same rows again with
    ``mode`` and return the stored table: twice the rows in append mode,
    once in overwrite mode. Nothing is de-duplicated.
    """
    target = scratch_path(spark, "user-orders-table")
    orders = read_table(spark, folder, "user_orders")
    write_table(orders, target, mode="errorifexists")
    _append_table(orders, target, mode=mode)
    return spark.read.parquet(target)


def validate_order_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count the delivered rows that break each rule the feature job assumes.

    Offending rows are written to a quarantine table (``out``, default a
    fresh folder under the checkpoint folder) tagged by rule; the inputs
    are left unchanged. Returns ``(rule, n_rows)`` for every rule.
    """
    from basketlens.operators.validation import quarantine, rule_counts

    out = out or scratch_path(spark, "quarantine")
    q = quarantine(
        read_table(spark, folder, "user_orders"),
        read_table(spark, folder, "order_products__prior"),
        read_table(spark, folder, "order_products__train"),
        read_table(spark, folder, "products"),
    )
    write_table(q, out)
    return rule_counts(spark.read.parquet(out))
