"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: anything they store goes under
the shared folder that the session names in ``spark.checkpoint.dir``
(or a path the caller passes). ``ensure_checkpoint_dir`` only fills the
setting in when it is unset, e.g. in tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and shuffle sizes
# from runtime statistics and splits skewed join partitions; dynamic
# partition overwrite lets a job replace only the partitions it writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small shuffles feeding CPU-heavy stages (hashing, windows) keep some
    # parallelism; large shuffles are still cut at the advisory size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot user's join partition even when the join feeds a per-user
    # aggregation; the extra shuffle then moves only partial aggregates.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication keeps every seen key; RocksDB keeps that
    # state on local disk (checkpointed to the shared folder), not on heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app: str = "basketlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above and no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings.update(
        {
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables.

    Taken from the session: the ``spark.checkpoint.dir`` setting (the folder
    the cluster names), else the SparkContext's checkpoint folder, else a
    folder inside the session's warehouse (``spark.sql.warehouse.dir``).
    When the context has no checkpoint folder yet, it is set to this one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set (tests)."""
    sc = spark.sparkContext
    if not (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(default)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
