import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.session import scratch_path
from basketlens.sources.fs import list_dir
from basketlens.streaming.features import FeatureStream, _as_events, start_feature_stream
from tests import golden


def _rows(df):
    return sorted(map(tuple, df.select(*schemas.FEATURE_COLUMNS).collect()))


def _drop(df, dest):
    df.coalesce(1).write.mode("append").parquet(dest)


def test_feature_stream_equals_batch_with_restarts(spark):
    h = golden.history(spark)
    base = scratch_path(spark, "stream")
    src = {k: f"{base}/{k}" for k in ("orders", "prior", "train")}
    half = F.col("order_id") % 2 == 0
    # Round 1: half the lines arrive before any order row; round 2: all orders;
    # round 3: the other lines and the orders again (repeated deliveries).
    rounds = [
        [(h.prior.where(half), "prior"), (h.train.where(half), "train")],
        [(h.orders, "orders")],
        [(h.prior.where(~half), "prior"), (h.train.where(~half), "train"), (h.orders, "orders")],
    ]
    job = None
    for deliveries in rounds:
        for df, kind in deliveries:
            _drop(df, src[kind])
        q, job = start_feature_stream(
            spark, src["orders"], src["prior"], src["train"], f"{base}/state", f"{base}/ckpt",
            max_files_per_trigger=1, buckets=4,
        )
        q.awaitTermination()
    want = reorder_features(PreparedHistory.of(h))
    assert _rows(job.read(spark)) == _rows(want)


def test_replayed_batch_is_idempotent(spark):
    from basketlens.streaming.features import EVENT, FeatureStream, _as_events

    h = golden.history(spark)
    events = (
        _as_events(h.orders, "order")
        .unionByName(_as_events(h.prior, "prior"))
        .unionByName(_as_events(h.train, "train"))
    )
    job = FeatureStream(scratch_path(spark, "replay"), buckets=4)
    job.process(events.where(F.col("kind") != "order"), 0)
    job.process(events.where(F.col("kind") == "order"), 1)
    first = _rows(job.read(spark))
    job.process(events.where(F.col("kind") == "order"), 1)  # the same batch again
    assert _rows(job.read(spark)) == first == _rows(reorder_features(PreparedHistory.of(h)))
    assert [f.name for f in EVENT.fields][0] == "kind"


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize("first", ["order", "line"])
def test_any_arrival_order_in_either_overwrite_mode(spark, mode, first):
    h = golden.history(spark)
    lines = _as_events(h.prior, "prior").unionByName(_as_events(h.train, "train"))
    batches = {"order": _as_events(h.orders, "order"), "line": lines}
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        job = FeatureStream(scratch_path(spark, "arrival"), buckets=4)
        job.process(batches.pop(first), 0)
        job.process(next(iter(batches.values())), 1)
        assert _rows(job.read(spark)) == _rows(reorder_features(PreparedHistory.of(h)))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_many_small_batches_are_merged_together(spark):
    h = golden.history(spark)
    events = (
        _as_events(h.orders, "order")
        .unionByName(_as_events(h.prior, "prior"))
        .unionByName(_as_events(h.train, "train"))
    )
    job = FeatureStream(scratch_path(spark, "small-batches"), buckets=4)
    for i in range(6):
        job.process(events.where(F.col("order_id") % 6 == i), i)
    assert _rows(job.read(spark)) == _rows(reorder_features(PreparedHistory.of(h)))
    assert job.table.latest_version(spark) == 5
    merges = [e for e in list_dir(spark, f"{job.table.path}/manifest") if e.is_dir]
    assert len(merges) <= 4


def test_a_merge_that_stopped_half_way_counts_no_line_twice(spark, monkeypatch):
    h = golden.history(spark)
    lines = _as_events(h.prior, "prior").unionByName(_as_events(h.train, "train"))
    job = FeatureStream(scratch_path(spark, "stopped"), buckets=4)
    with monkeypatch.context() as m:
        m.setattr(job, "_refresh", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.process(_as_events(h.orders, "order").unionByName(lines), 0)
    job.process(_as_events(h.orders, "order"), 1)
    assert _rows(job.read(spark)) == _rows(reorder_features(PreparedHistory.of(h)))
