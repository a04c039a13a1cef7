import math

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators import profiling as P
from basketlens.operators.evaluation import roc_auc, roc_curve
from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.plans import profile_jobs as PJ
from tests import golden


def test_constant_column(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "x double, z double")
    r = {(a.col_a, a.col_b): a.r for a in P.correlation_matrix(df, ["x", "z"]).collect()}
    assert r[("x", "z")] is None and r[("x", "x")] is None and r[("z", "z")] == 1.0
    zs = P.standardize(df.withColumn("user_id", F.lit(1)).withColumn("product_id", F.lit(1)), ["x"])
    assert {row.z_x for row in zs.collect()} == {0.0}
    h = P.histogram(df, "x", 2).orderBy("bin").collect()
    assert [(b.bin_lo, b.bin_hi, b.n) for b in h] == [(0.5, 1.0, 0), (1.0, 1.5, 10)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    h = P.histogram(df, "x", 2).orderBy("bin").collect()
    assert [b.n for b in h] == [1, 2]
    d = P.density_histogram(df, "x", 2).collect()
    assert math.isclose(sum(b.density * (b.bin_hi - b.bin_lo) for b in d), 1.0)


def test_roc_on_golden_rows(spark):
    f = reorder_features(PreparedHistory.of(golden.history(spark)))
    auc = roc_auc(f, "total_buy_n5").first()
    assert math.isclose(auc.auc, 0.59) and (auc.n_pos, auc.n_neg) == (5, 10)
    curve = roc_curve(f, "total_buy_n5").collect()
    assert len(curve) == len({r.total_buy_n5 for r in f.collect()}) + 1
    lowest = min((r for r in curve if r.threshold is not None), key=lambda r: r.threshold)
    assert (lowest.fpr, lowest.tpr) == (1.0, 1.0)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "s double, y int")
    assert roc_auc(df, "s").first().auc is None


def test_auc_label_swap_and_transform(spark):
    rows = [(float(i % 13), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    a = roc_auc(df, "s").first().auc
    b = roc_auc(df.withColumn("y", 1 - F.col("y")), "s").first().auc
    c = roc_auc(df.withColumn("s", F.exp("s")), "s").first().auc
    assert math.isclose(a + b, 1.0) and math.isclose(a, c)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4))
    x = np.abs(x)
    rows = [(i, 1, float(a), float(b), float(c), float(d)) for i, (a, b, c, d) in enumerate(x)]
    df = spark.createDataFrame(
        rows,
        "user_id long, product_id long, total_buy_n5 double, order_ratio_by_chance_n5 double, "
        "useritem_order_days_max_n5 double, useritem_order_days_min_n5 double",
    )
    got = P.pca_projection(df).orderBy("user_id").collect()
    z = np.column_stack([x[:, 0], x[:, 1], np.log1p(x[:, 2]), np.log1p(x[:, 3])])
    z = (z - z.mean(0)) / z.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    comps = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] *= -1
    want = z @ comps
    assert np.allclose([[r.pc_1, r.pc_2] for r in got], want, atol=1e-9)
    assert np.var(want[:, 0]) >= np.var(want[:, 1])


def test_null_counts_on_golden(spark):
    f = reorder_features(PreparedHistory.of(golden.history(spark)))
    counts = {r.column_name: r.n_null for r in P.null_counts(f).collect()}
    assert set(counts) == set(f.columns) and all(v == 0 for v in counts.values())


def test_hexbin_counts_sum(spark):
    rows = [(float(i % 17), float(i % 5) / 4, i % 2) for i in range(500)]
    df = spark.createDataFrame(rows, "x double, v double, y int")
    h = P.hexbin_counts(df, "x", "v", "y", 10).collect()
    assert sum(r.n for r in h) == 500
    for r in h:
        assert (r.cx % 1 == 0) == (r.cy % 1 == 0)


def test_profile_job_writes_every_analysis(spark, data_dir):
    import os

    from basketlens.plans.profile_jobs import profile_features
    from basketlens.session import scratch_path

    out = scratch_path(spark, "profile")
    report = {r.analysis: r.n_rows for r in profile_features(spark, os.path.join(data_dir, "sf0.001"), out).collect()}
    assert report["null_counts"] == 9 and report["correlation_matrix"] == 36
    assert report["histogram_days_max"] == 20 and report["value_shares"] == 2
    assert report["pca_class_histograms"] == 200
    assert all(n > 0 for n in report.values())


def _counted(spark, n=50):
    """Made-up feature rows, and a counter of how many were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(i, 1, i % 2, i % 5, i % 7 / 7, float(i % 11), float(i % 3)) for i in range(n)]
    schema = "user_id long, product_id long, y int, total_buy_n5 long, order_ratio_by_chance_n5 double, useritem_order_days_max_n5 double, useritem_order_days_min_n5 double"
    return spark.createDataFrame(rows, schema).mapInArrow(count, schema), seen


def test_pca_computes_its_input_once(spark):
    df, seen = _counted(spark)
    assert P.pca_projection(df).count() == 50
    assert len(P.pca_projection(df).collect()) == 50
    assert seen.value == 100


def test_component_histograms_compute_the_features_once(spark, monkeypatch):
    df, seen = _counted(spark)
    monkeypatch.setattr(PJ, "feature_table", lambda *_: df)
    bins = PJ.pca_class_histograms(spark, "", bins=4).collect()
    assert sum(b.n for b in bins) == 100 and len(bins) == 16
    assert seen.value == 50


def test_component_hexagons_compute_the_features_once(spark, monkeypatch):
    df, seen = _counted(spark)
    monkeypatch.setattr(PJ, "feature_table", lambda *_: df)
    assert sum(c.n for c in PJ.pca_hexbin_counts(spark, "").collect()) == 50
    assert seen.value == 50
