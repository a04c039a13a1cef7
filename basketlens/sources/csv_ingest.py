"""Loading a folder of delivered CSV files into stored tables.

Each ``*.csv`` file of the folder becomes one table named after the file
(without the suffix); other files are skipped. Column names have their
spaces replaced by ``_`` (a clash is an error), values are cast to the
fixed schema of a known table, and each table gains a dense 1..N row
index in file order, numbered from per-split row counts (no shuffle). The
scan is an ordinary distributed CSV read, so a large file is split across
tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.functions.ranking import dense_index, scan_order_index
from basketlens.sources.fs import list_dir, path_exists
from basketlens.sources.sinks import write_table


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace each space in a column name with ``_``; fail if two names clash.

    Column order and values are unchanged; names without spaces pass as is.
    """
    new = [c.replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        key = name.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} both become {name!r}")
        seen[key] = old
    return df.toDF(*new)


def add_row_index(df: DataFrame, order_by, name: str = "index", start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start..start+N-1`` in ``order_by`` order.

    Dense and without holes; rows that tie on ``order_by`` get consecutive
    numbers in an unspecified order. Independent of partitioning.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    indexed = dense_index(df, order, name=name)
    if start != 1:
        indexed = indexed.withColumn(name, F.col(name) + (start - 1))
    return indexed


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """``{table name: path}`` for each ``*.csv`` directly in ``folder``.

    A ``.csv`` may be one file or a folder of parts, each with a header. Only
    names are listed, nothing is read; all else is skipped.
    """
    found = {
        e.name[: -len(".csv")]: e.path
        for e in list_dir(spark, folder)
        if e.name.lower().endswith(".csv")
    }
    return dict(sorted(found.items()))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV file with a header; cast to ``schema`` by (normalised) name.

    Quoted fields may hold commas and doubled quotes; an empty field is NULL;
    text keeps its blanks and case. Columns not in ``schema`` stay strings.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    raw = normalize_columns(raw)
    if schema is None:
        return raw
    types = {f.name.lower(): f.dataType for f in schema.fields}
    return raw.select(
        *[
            F.col(f"`{c}`").cast(types[c.lower()]).alias(c) if c.lower() in types else F.col(f"`{c}`")
            for c in raw.columns
        ]
    )


def ingest_csv_dir(
    spark: SparkSession,
    folder: str,
    out: str,
    mode: str = "append",
    table_schemas: Mapping[str, T.StructType] = schemas.TABLES,
) -> DataFrame:
    """Load every ``*.csv`` of ``folder`` into ``out/<table>`` and report it.

    ``mode`` is ``append`` (a rerun adds the rows again; the index continues
    after the stored rows) or ``overwrite``. Returns one row per table:
    ``(table_name, n_rows, n_columns)`` of the stored table, index included.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    report = []
    for table, path in list_csv_files(spark, folder).items():
        df = read_csv(spark, path, table_schemas.get(table))
        target = f"{out}/{table}"
        start = 1
        if mode == "append" and path_exists(spark, target):
            start = spark.read.parquet(target).count() + 1
        indexed = scan_order_index(df, "index", start)
        write_table(indexed, target, mode)
        stored = spark.read.parquet(target)
        report.append((table, stored.count(), len(stored.columns)))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_columns int")
