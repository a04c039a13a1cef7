"""Statistics over no rows and over small sets of values."""

import random

from basketlens.operators import model as M
from basketlens.operators.evaluation import roc_auc, roc_curve
from basketlens.operators.profiling import approx_distinct_counts

SCORED = "y int, score double"


def test_roc_of_no_rows(spark):
    none = spark.createDataFrame([], SCORED)
    area = roc_auc(none, "score").first()
    assert (area["auc"], area["n_pos"] or 0, area["n_neg"] or 0) == (None, 0, 0)
    roc_curve(none, "score").collect()
    train = spark.createDataFrame([(0, 0.1), (0, 0.2), (1, 0.3)], SCORED)
    base = M.majority_baseline(train, none).first()
    assert base["majority_class"] == 0 and base["auc_test"] is None


def test_small_distinct_counts_are_exact(spark):
    rng = random.Random(5)
    columns = [f"c{i}" for i in range(30)]
    sets = [[rng.uniform(-1e6, 1e6) for _ in range(rng.randint(1, 100))] for _ in columns]
    rows = [tuple(s[i] if i < len(s) else None for s in sets) for i in range(100)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    counts = {r.column_name: r.approx_n_distinct for r in approx_distinct_counts(table, columns).collect()}
    assert counts == {c: len(set(s)) for c, s in zip(columns, sets)}


def test_grid_prefers_the_depth_that_the_data_need(spark):
    # Made-up rows whose label is the exclusive or of two features: one split can't tell.
    rows = [(u, p, u % 2, float(p % 2), 1, 1.0, int(u % 2 != p % 2)) for u in range(20) for p in range(20)]
    names = "user_id long, product_id long, total_buy_n5 int, order_ratio_by_chance_n5 double, "
    train = spark.createDataFrame(rows, names + "useritem_order_days_max_n5 int, useritem_order_days_min_n5 double, y int")
    grid = {"flat": (False, M.BoostingParams(n_trees=2, max_depth=1)), "deep": (False, M.BoostingParams(n_trees=2, max_depth=3))}
    results = M.cross_validate(train, k=2, candidates=grid)
    per_fold = {(r.candidate, r.fold): r for r in results.collect()}
    assert len(per_fold) == 4 and per_fold["flat", 0].n_validation == per_fold["deep", 0].n_validation
    assert M.summarize_cv(results).where("rank = 1").first()["candidate"] == "deep"
