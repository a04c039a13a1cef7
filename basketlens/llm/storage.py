"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import scratch_path
from basketlens.sources.sinks import shuffles_freed, stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number in ``_row`` that tells rows apart, also those with equal or missing ids.

    The numbers are stored with the rows, as computing them again could deal them differently.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def numbered_once(docs: DataFrame) -> DataFrame:
    """``numbered``, dealt by ``_row``: the only time that the texts are shuffled, as joins on ``_row`` find them in place."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return stored_in_place(rows.repartition(parts, "_row"), "_row", parts, "numbered-documents")


def only_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those rows of a ``numbered`` table whose ``_row`` is in ``chosen``, a table of one column.

    Texts stay where they are, however many rows are chosen: every task gets the
    chosen numbers as bitmaps. 32,768 numbers that follow each other share one of
    4 KB, so a billion rows take some 125 MB.
    """
    number = F.col(chosen.columns[0])
    bitmaps = chosen.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    bitmaps = stored(bitmaps, "chosen-rows")
    at = F.bitmap_bit_position(rows["_row"])
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(rows["_row"]) == bitmaps["bucket"])
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*(rows[f"`{c}`"] for c in rows.columns))


def stored_in_place(frame: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """``stored``, with the rows of each shuffle partition of ``key`` in files of their own (buckets)."""
    spark, path = frame.sparkSession, scratch_path(frame.sparkSession, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    with shuffles_freed(spark):
        frame.write.bucketBy(parts, key).option("compression", "zstd").option("path", path).format("parquet").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # takes the name only; the files stay, and ``rows`` knows them
    return rows
