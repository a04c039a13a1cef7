"""Laws the jobs must keep on the delivered tables (sf0.01 and the odd copy)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from basketlens.plans import history_jobs as HJ
from basketlens.plans import profile_jobs as PJ

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_feature_laws(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    f = HJ.feature_table(spark, folder).cache()
    try:
        assert f.select("user_id", "product_id").distinct().count() == f.count()
        assert f.where("useritem_order_days_min_n5 > useritem_order_days_max_n5").count() == 0
        assert f.where("abs(total_buy_ratio_n5 * 5 - total_buy_n5) > 1e-9").count() == 0
        labeled = HJ.labeled_reorder_features(spark, folder)
        # Row-level subset check on the driver (small tables): exceptAll over a
        # plan with dropDuplicates hits an internal error in this Spark version.
        every = set(map(tuple, f.collect()))
        assert all(tuple(r) in every for r in labeled.collect())
        rate_all = f.agg(F.avg("y")).first()[0]
        rate_labeled = labeled.agg(F.avg("y")).first()[0]
        assert rate_labeled >= rate_all
        nulls = {r.column_name: r.n_null for r in PJ.null_counts(spark, folder).collect()}
        assert all(v == 0 for k, v in nulls.items() if k != "useritem_order_days_min_n5")
    finally:
        f.unpersist()


@pytest.mark.parametrize("scale", SCALES)
def test_profile_laws(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    corr = {(r.col_a, r.col_b): r.r for r in PJ.correlation_matrix(spark, folder).collect()}
    assert len(corr) == 36
    assert math.isclose(corr[("total_buy_n5", "total_buy_ratio_n5")], 1.0, abs_tol=1e-9)
    for (a, b), r in corr.items():
        assert r is None or math.isclose(r, corr[(b, a)], abs_tol=1e-12)
    shares = PJ.value_shares(spark, folder).collect()
    assert math.isclose(sum(r.share for r in shares), 1.0)
    dens = PJ.density_histogram(spark, folder).collect()
    assert math.isclose(sum(r.density * (r.bin_hi - r.bin_lo) for r in dens), 1.0)
    rates = PJ.feature_label_rates(spark, folder).collect()
    assert all(math.isclose(r.rate_0 + r.rate_1, 1.0) for r in rates)
    counts = {r.split_name: r.n for r in PJ.row_counts(spark, folder).collect()}
    assert counts["all"] == sum(v for k, v in counts.items() if k != "all")


@pytest.mark.parametrize("scale", SCALES)
def test_roc_laws(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    curve = sorted(
        (r for r in PJ.roc_curve(spark, folder).collect() if r.threshold is not None),
        key=lambda r: -r.threshold,
    )
    fpr = [r.fpr for r in curve]
    tpr = [r.tpr for r in curve]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)
    assert (fpr[-1], tpr[-1]) == (1.0, 1.0)
    auc = PJ.roc_auc(spark, folder).first().auc
    assert 0.0 <= auc <= 1.0


@pytest.mark.parametrize("scale", SCALES)
def test_split_laws(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    by_row = PJ.holdout_split(spark, folder)
    n = by_row.count()
    share = by_row.where("split = 'test'").count() / n
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / n)
    by_user = PJ.holdout_split_by_user(spark, folder)
    users = by_user.groupBy("user_id").agg(F.count_distinct("split").alias("k"), F.first("split").alias("s"))
    assert users.where("k > 1").count() == 0
    u = users.count()
    assert abs(users.where("s = 'test'").count() / u - 0.3) <= 3 * math.sqrt(0.21 / u)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {r.column_name: r.n_distinct for r in PJ.distinct_counts(spark, folder).collect()}
    approx = {r.column_name: r.approx_n_distinct for r in PJ.approx_distinct_counts(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        if n <= 100:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.15 * n, name
