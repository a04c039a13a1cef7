"""File-system helpers for any Hadoop-supported path (local, HDFS, object stores).

PySpark has no public Python API for listing folders or checking paths,
so these few helpers go through the session's Hadoop file system; every
other module uses them instead of touching the JVM gateway itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool
    size: int
    modified: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, e.g. a stream source not yet delivered to."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """The entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        Entry(
            st.getPath().getName(),
            st.getPath().toString(),
            bool(st.isDirectory()),
            int(st.getLen()),
            int(st.getModificationTime()),
        )
        for st in fs.listStatus(p)
    ]
