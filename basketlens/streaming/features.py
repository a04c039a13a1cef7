"""Keeping the feature table current while orders and lines arrive as streams.

The three delivered tables are read as file streams and unioned into one
tagged stream, so one query (one checkpoint) sees them in arrival order.
Lines may arrive before their order row. ``foreachBatch`` stores each
micro-batch as it came (``arrived/batch_id=<id>``). Once the waiting rows
outweigh the merged ones ``MERGE_AT`` times, and whenever the table is read,
they are merged together, so the work grows with the rows and not with the
number of micro-batches. A merge

1. stores the raw order rows by user bucket
   (``orders/batch_id=<id>/bucket=<b>``);
2. resolves lines against every stored order: a line whose order is known
   is stored with its user's bucket (``resolved/batch_id=<id>/bucket=<b>``),
   the rest are carried in a new version of the pending set
   (``pending/batch_id=<id>``), to be resolved when their order arrives;
3. recomputes the features of the user buckets these rows touched, from
   the stored orders and resolved lines of those buckets only (partition
   pruning), and replaces those buckets of the feature table.

Resolving lines reads the ``order_id`` and ``user_id`` columns of every
stored order row; everything else reads only the touched buckets.

Every write is keyed by the id of the last batch in it, and the pending set is
written last. What an interrupted merge left behind is not read, and a batch
replayed after a failure rewrites the same folders: the result is exactly-once
although ``foreachBatch`` itself is at-least-once. Lines whose order never arrives
stay pending and are never counted.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.sources.bucketed_table import DEFAULT_BUCKETS, BucketedTable, bucket_of, write_buckets, written_buckets
from basketlens.sources.fs import list_dir, make_dirs, path_exists
from basketlens.sources.tables import OrderHistory

ORDER_COLS = [f.name for f in schemas.ORDERS.fields]
LINE_COLS = [f.name for f in schemas.LINES.fields]
MERGE_AT = 2
_ONE_AT_A_TIME = Lock()  # a reader's merge must not meet one of the stream

EVENT = T.StructType(
    [T.StructField("kind", T.StringType())]
    + list(schemas.ORDERS.fields)
    + [f for f in schemas.LINES.fields if f.name != "order_id"]
)

RESOLVED = T.StructType(
    [T.StructField("source", T.StringType())]
    + list(schemas.LINES.fields)
    + [T.StructField("user_id", T.LongType())]
)

PENDING = T.StructType([T.StructField("source", T.StringType())] + list(schemas.LINES.fields))


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        *[
            F.lit(kind).alias("kind")
            if f.name == "kind"
            else (F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
            for f in EVENT.fields
        ]
    )


def event_stream(
    spark: SparkSession,
    orders_source: str,
    prior_source: str,
    train_source: str,
    max_files: int | None = None,
) -> DataFrame:
    """The three file streams as one stream of tagged events."""

    def read(folder, schema):
        make_dirs(spark, folder)
        r = spark.readStream.schema(schema)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(folder)

    return (
        _as_events(read(orders_source, schemas.ORDERS), "order")
        .unionByName(_as_events(read(prior_source, schemas.LINES), "prior"))
        .unionByName(_as_events(read(train_source, schemas.LINES), "train"))
    )


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """The ids of the ``batch_id=<i>`` folders that were written completely, in order."""
    return sorted(
        int(e.name.split("=", 1)[1])
        for e in list_dir(spark, folder)
        if e.is_dir and e.name.startswith("batch_id=") and path_exists(spark, f"{e.path}/_SUCCESS")
    )


class FeatureStream:
    """State folders and the micro-batch step of the streaming feature job."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.arrived = f"{self.root}/arrived"
        self.orders = f"{self.root}/orders"
        self.resolved = f"{self.root}/resolved"
        self.pending = f"{self.root}/pending"
        self.table = BucketedTable(f"{self.root}/features", "user_id", buckets)

    def _stored(self, spark: SparkSession, folder: str, schema, merges: list[int]) -> DataFrame:
        if not path_exists(spark, folder):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).option("basePath", folder).parquet(folder)
        return df.where(F.col("batch_id").isin(merges)).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, and merge all that wait if they have become many."""
        spark = batch.sparkSession
        with _ONE_AT_A_TIME:
            path = f"{self.arrived}/batch_id={batch_id}"
            batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
            merged = max((i for i in _complete(spark, self.pending) if i < batch_id), default=-1)
            size = {False: 0, True: 0}
            for i in _complete(spark, self.arrived):
                size[i > merged] += sum(e.size for e in list_dir(spark, f"{self.arrived}/batch_id={i}"))
            if size[True] >= MERGE_AT * size[False]:
                self._merge(spark, batch_id)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Bring the feature table up to ``batch_id``."""
        buckets = self.table.buckets
        merges = [i for i in _complete(spark, self.pending) if i < batch_id]
        previous = f"{self.pending}/batch_id={merges[-1]}" if merges else None
        waiting = [i for i in _complete(spark, self.arrived) if max(merges, default=-1) < i <= batch_id]
        merges.append(batch_id)
        b = spark.read.schema(EVENT).parquet(*[f"{self.arrived}/batch_id={i}" for i in waiting])
        new_orders = b.where(F.col("kind") == "order").select(*ORDER_COLS)
        new_lines = b.where(F.col("kind") != "order").select(
            F.col("kind").alias("source"), *LINE_COLS
        )
        write_buckets(
            new_orders.withColumn("bucket", bucket_of("user_id", buckets)), f"{self.orders}/batch_id={batch_id}"
        )

        order_schema = T.StructType(
            list(schemas.ORDERS.fields)
            + [T.StructField("batch_id", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        )
        all_orders = self._stored(spark, self.orders, order_schema, merges)
        owners = all_orders.select("order_id", "user_id").dropDuplicates(["order_id"])

        candidates = new_lines
        if previous:
            candidates = candidates.unionByName(spark.read.schema(PENDING).parquet(previous))
        resolved_now = candidates.join(owners, "order_id", "inner").withColumn(
            "bucket", bucket_of("user_id", buckets)
        )
        write_buckets(resolved_now, f"{self.resolved}/batch_id={batch_id}")

        touched = sorted(
            written_buckets(spark, f"{self.orders}/batch_id={batch_id}")
            | written_buckets(spark, f"{self.resolved}/batch_id={batch_id}")
        )
        if touched:
            self._refresh(spark, all_orders, touched, merges)
        unresolved = candidates.join(owners, "order_id", "left_anti")
        unresolved.write.mode("overwrite").parquet(f"{self.pending}/batch_id={batch_id}")

    def _refresh(self, spark: SparkSession, all_orders: DataFrame, touched: list[int], merges: list[int]) -> None:
        """Recompute the features of the ``touched`` buckets."""
        orders_t = all_orders.where(F.col("bucket").isin(touched)).drop("bucket")
        resolved_schema = T.StructType(
            list(RESOLVED.fields)
            + [T.StructField("batch_id", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        )
        lines_t = self._stored(spark, self.resolved, resolved_schema, merges).where(
            F.col("bucket").isin(touched)
        )
        history = OrderHistory(
            orders=orders_t,
            prior=lines_t.where(F.col("source") == "prior").select(*LINE_COLS),
            train=lines_t.where(F.col("source") == "train").select(*LINE_COLS),
        )
        self.table.replace(reorder_features(PreparedHistory.of(history)), touched, merges[-1])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current feature table, after merging what waits.

        While the stream runs, call this in its own process only; others can
        read ``table``, which holds all rows up to the last merge.
        """
        with _ONE_AT_A_TIME:
            arrived = _complete(spark, self.arrived)
            if arrived and arrived[-1] not in _complete(spark, self.pending):
                self._merge(spark, arrived[-1])
        return self.table.read(spark, schemas.FEATURES).select(*schemas.FEATURE_COLUMNS)


def start_feature_stream(
    spark: SparkSession,
    orders_source: str,
    prior_source: str,
    train_source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[StreamingQuery, FeatureStream]:
    """Start the streaming feature job; returns the query and its state handle."""
    job = FeatureStream(state_root, buckets)
    events = event_stream(spark, orders_source, prior_source, train_source, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), job
