"""Model invariants on a planted signal: each pair has a hashed buying rate
of 0.1 or 0.8 that drives both its history and its label."""

import math

import pytest

from basketlens.operators import model as M
from basketlens.operators.evaluation import roc_auc
from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.operators.sampling import holdout_split
from basketlens.plans import model_jobs as MJ
from basketlens.plans.history_jobs import feature_table
from basketlens.session import scratch_path
from tests import golden


def planted_history(spark, users=120, products=12, orders_per_user=8):
    import random

    rnd = random.Random(5)
    orders, prior, train = [], [], []
    for u in range(1, users + 1):
        rates = {p: (0.8 if rnd.random() < 0.3 else 0.1) for p in range(1, products + 1)}
        for k in range(1, orders_per_user + 1):
            oid = u * 100 + k
            last = k == orders_per_user
            orders.append((oid, u, "train" if last else "prior", k, 0, 0, None if k == 1 else float(rnd.randint(1, 30))))
            for p, r in rates.items():
                if rnd.random() < r:
                    (train if last else prior).append((oid, p, 1, 0))
    return golden.history(spark, orders, prior, train)


@pytest.fixture(scope="module")
def fitted(spark):
    f = reorder_features(PreparedHistory.of(planted_history(spark)))
    split = holdout_split(f)
    train = split.where("split = 'train'").drop("split").cache()
    test = split.where("split = 'test'").drop("split").cache()
    model = M.fit_boosted_trees(train)
    yield model, train, test
    train.unpersist()
    test.unpersist()


def test_planted_signal_is_learned(fitted):
    model, _, test = fitted
    auc = roc_auc(M.predict_proba(model, test), "probability").first().auc
    assert auc > 0.75


def test_scores_are_probabilities_and_repeatable(fitted):
    model, _, test = fitted
    a = M.predict_proba(model, test).select("user_id", "product_id", "probability")
    rows = a.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    again = {(r.user_id, r.product_id): r.probability for r in a.collect()}
    assert all(again[(r.user_id, r.product_id)] == r.probability for r in rows)


def test_save_and_reload_scores_the_same(spark, fitted):
    model, _, test = fitted
    path = scratch_path(spark, "model")
    model.save(spark, path)
    loaded = M.BoostedTrees.load(spark, path)
    a = M.predict_proba(model, test, "p1").select("user_id", "product_id", "p1")
    b = M.predict_proba(loaded, test, "p2").select("user_id", "product_id", "p2")
    assert a.join(b, ["user_id", "product_id"]).where("p1 <> p2").count() == 0


def test_importances(spark, fitted):
    model, _, _ = fitted
    imp = M.feature_importance(model, spark).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0)
    assert [r.rank for r in imp] == [1, 2, 3, 4]
    assert all(imp[i].importance >= imp[i + 1].importance for i in range(3))


def test_missing_minimum_is_not_zero(spark):
    # Made-up rows: products without a minimum are bought again, those with a minimum of 0 are not.
    rows = [(1, 0.2, 30.0, None if i % 2 else 0.0, i % 2) for i in range(200)]
    names = "total_buy_n5 int, order_ratio_by_chance_n5 double, useritem_order_days_max_n5 double, useritem_order_days_min_n5 double, y int"
    table = spark.createDataFrame(rows, names)
    scored = M.predict_proba(M.fit_boosted_trees(table), table).distinct().collect()
    score = {r.useritem_order_days_min_n5: r.probability for r in scored}
    assert len(scored) == 2 and score[None] > 0.9 and score[0.0] < 0.1


def test_majority_baseline(spark, fitted):
    _, train, test = fitted
    b = M.majority_baseline(train, test).first()
    assert b.majority_class in (0, 1) and b.auc_test == 0.5
    assert b.positive_probability == float(b.majority_class)


def test_model_jobs_build_the_features_once(spark, monkeypatch):
    history = planted_history(spark, users=40)
    folder = scratch_path(spark, "planted")
    tables = {"user_orders": history.orders, "order_products__prior": history.prior, "order_products__train": history.train}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    built = []
    monkeypatch.setattr(MJ, "feature_table", lambda *a: built.append(a) or feature_table(*a))
    scores = MJ.score_all_pairs(spark, folder)
    assert {r.model for r in MJ.evaluate_holdout(spark, folder).collect()} == {"boosted_trees", "majority_baseline"}
    fitting, scoring = MJ.fit_sampled_model(spark, folder).orderBy("stage").collect()
    assert fitting.n_rows == 2 * fitting.n_positive > 0 and scoring.n_rows > scoring.n_positive
    assert len(built) == 1
    keys = ["user_id", "product_id", "up_pair"]
    assert sorted(scores.select(*keys).collect()) == sorted(feature_table(spark, folder).select(*keys).collect())
