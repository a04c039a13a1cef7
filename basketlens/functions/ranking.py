"""Global ranks, dense row numbers and running sums without a one-task window.

A window with no partition key (or keyed on a two-valued label) sends
every row to one or two tasks. The helpers here split the order into
order-preserving buckets first, total each bucket (a small table),
turn the totals into offsets, and then number or sum rows inside each
bucket in parallel:

- ``hash_rank``: rank within a few classes by a uniform hash; buckets are
  the hash's top bits, so they are balanced without any sampling.
- ``running_sums``: running sums over a unique numeric key (e.g. distinct
  scores); buckets come from approximate quantiles of that key.
- ``dense_index``: 1..N in any order of any columns; rows are range
  partitioned, sorted and checkpointed once, so the numbering is fixed
  even if tasks are retried.
- ``scan_order_index``: 1..N in the order of a file scan or checkpoint,
  from per-partition counts, with no shuffle.

Only bucket totals (at most a few thousand rows) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint_dir
from basketlens.sources.sinks import stored

HASH_BITS = 32


def _offsets(counts: DataFrame, part: Sequence[str], bucket: str, value: str) -> DataFrame:
    """Exclusive running total of ``value`` over buckets, per ``part`` (small input)."""
    w = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum(value).over(w), F.lit(0)))


def hash_rank(
    df: DataFrame,
    classes: Sequence[str],
    hash_col: str,
    ties: Sequence[str],
    name: str = "rank",
    bucket_bits: int = 10,
) -> DataFrame:
    """1-based rank of each row within its class, ordered by ``hash_col`` then ``ties``.

    ``hash_col`` must be a uniform non-negative ``HASH_BITS``-bit integer and
    ``classes`` must have few distinct values (e.g. a 0/1 label): the
    broadcast offset table has ``classes x 2**bucket_bits`` rows at most.
    """
    ranked, _ = hash_rank_with_counts(df, classes, hash_col, ties, name, bucket_bits)
    return ranked


def hash_rank_with_counts(
    df: DataFrame,
    classes: Sequence[str],
    hash_col: str,
    ties: Sequence[str],
    name: str = "rank",
    bucket_bits: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """``hash_rank`` plus its small ``(classes..., _bucket, _n)`` count table,
    from which callers can derive class sizes without another pass.

    The rows are stored, as both the counts and the ranks need them."""
    shift = HASH_BITS - bucket_bits
    tagged = stored(df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift)), "rows-to-rank")
    counts = tagged.groupBy(*classes, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, classes, "_bucket", "_n").drop("_n")
    joined = tagged.join(F.broadcast(offsets), [*classes, "_bucket"], "inner")
    w = Window.partitionBy(*classes, "_bucket").orderBy(hash_col, *ties)
    ranked = joined.withColumn(name, F.row_number().over(w) + F.col("_offset")).drop(
        "_bucket", "_offset"
    )
    return ranked, counts


def quantile_bucket(df: DataFrame, col: str, buckets: int, out: str) -> DataFrame:
    """Add ``out``: an order-preserving bucket of ``col`` from approximate quantiles.

    Only the ``buckets - 1`` boundaries reach the driver. Equal keys always
    share a bucket, so the bucket order is consistent with the key order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(col, probs, 1.0 / (4 * buckets)) if probs else []
    if not bounds:  # one bucket asked for, or no rows to take quantiles from
        return df.withColumn(out, F.lit(0.0))
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    as_double = df.withColumn("_bucket_key", F.col(col).cast("double"))
    bucketizer = Bucketizer(
        splits=splits, inputCol="_bucket_key", outputCol=out, handleInvalid="keep"
    )
    return bucketizer.transform(as_double).drop("_bucket_key")


def running_sums(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Add ``cum_<value>``: the sum of ``value`` over all rows whose ``key`` comes
    at or before this row's key in the chosen direction. ``key`` must be unique
    and non-NULL (e.g. one row per distinct score)."""
    b = quantile_bucket(df, key, buckets, "_bucket")
    if descending:
        b = b.withColumn("_bucket", -F.col("_bucket"))
    totals = b.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(w_b), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    joined = b.join(F.broadcast(offsets), "_bucket", "inner")
    order = F.col(key).desc() if descending else F.col(key).asc()
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        "*", *[(F.sum(v).over(w) + F.col(f"_o_{v}")).alias(f"cum_{v}") for v in values]
    )
    return out.drop("_bucket", *[f"_o_{v}" for v in values])


def dense_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "index", partitions: int | None = None
) -> DataFrame:
    """Number the rows 1..N in the given order, without holes.

    Rows are range partitioned on the order columns plus a row tie-breaker
    (so one repeated key can spread over several partitions), sorted within
    each partition and checkpointed to the session's checkpoint folder. The
    numbering then follows from per-partition row counts. Rows that tie on
    every order column get consecutive numbers in an unspecified order.
    """
    checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order_cols, F.col("_tie")]
    # Without an explicit count AQE may merge neighbouring ranges of a small input.
    ranged = tagged.repartitionByRange(partitions, *keys) if partitions else tagged.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    return scan_order_index(ranged, name).drop("_tie")


def scan_order_index(df: DataFrame, name: str = "index", start: int = 1) -> DataFrame:
    """Number the rows of a file scan ``start..start+N-1`` in scan order.

    For a frame read straight from files (no shuffle in between), the
    partitions and the row order inside them are fixed by the file splits,
    so the number is the rows of all earlier partitions plus the row's
    position in its own partition. This costs one extra pass for the
    per-partition counts and no shuffle, and a retried task numbers its
    rows the same way. For a single file the order is the file's row order.
    """
    located = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    within = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        located.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, F.col("_offset") + within + start)
        .drop("_pid", "_pos", "_offset")
    )
