"""Reading the delivered tables.

Each table lives in ``<folder>/<name>.parquet`` (a file or a folder of
part files). The declared schema is applied, so the scan reads only the
columns a plan needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens import schemas

LINES_PER_TASK = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table by name with its fixed schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class OrderHistory:
    """The three tables the feature job reads.

    ``partitions`` is how many tasks should share the lines, None to leave it to Spark.
    """

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    partitions: int | None = None


def dealt(rows: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into a fixed number of partitions, if one is given.

    Spark merges partitions by their compressed size. Lines of ids compress so
    well that a task could get tens of millions of them, too many to sort or to
    group in memory. A number of partitions that is asked for stays.
    """
    return rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)


def line_partitions(lines: DataFrame) -> int | None:
    """Partitions of ``LINES_PER_TASK`` lines, or None if all cores get fewer anyway.

    ``lines`` is a table read from Parquet, whose footers tell the number of rows.
    """
    needed = -(-lines.count() // LINES_PER_TASK)
    return needed if needed > lines.sparkSession.sparkContext.defaultParallelism else None


def read_history(spark: SparkSession, folder: str) -> OrderHistory:
    """Orders plus prior and train lines from one folder."""
    prior = read_table(spark, folder, "order_products__prior")
    return OrderHistory(
        orders=read_table(spark, folder, "user_orders"),
        prior=prior,
        train=read_table(spark, folder, "order_products__train"),
        partitions=line_partitions(prior),
    )
