"""Suggestion lists, their hit rates, product pairs and the search for settings, on rows worked out by hand."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import baskets, recommend
from basketlens.operators import model as M
from basketlens.session import scratch_path

SCORED = "user_id long, product_id long, y int, score double"


def test_top_products_break_ties_by_id(spark):
    rows = [(1, 5, 0, 0.5), (1, 3, 0, 0.5), (1, 9, 1, 0.7), (1, 1, 0, None), (2, 4, 0, 0.1)]
    top = recommend.top_products(spark.createDataFrame(rows, SCORED), "score", 2).collect()
    assert sorted((r.user_id, r["rank"], r.product_id) for r in top) == [(1, 1, 9), (1, 2, 3), (2, 1, 4)]


def test_hit_rates(spark):
    rows = [(1, 1, 1, 0.9), (1, 2, 0, 0.8), (1, 3, 1, 0.7), (2, 1, 0, 0.9)]
    got = recommend.hit_rates(spark.createDataFrame(rows, SCORED), {"model": "score"}, k=4).orderBy("k").collect()
    assert [tuple(r)[1:5] for r in got] == [(1, 2, 1, 2), (2, 3, 1, 2), (3, 4, 2, 2), (4, 4, 2, 2)]
    assert got[0].precision == 0.5 and got[2].recall == 1.0
    none = recommend.hit_rates(spark.createDataFrame([], SCORED), {"model": "score"}, k=2).collect()
    assert len(none) == 2 and all(r.n_listed == 0 and r.precision is None and r.recall is None for r in none)


def test_open_orders_and_catalog_names(spark):
    orders = spark.createDataFrame(
        [(1, 1, "prior", 1), (2, 1, "test", 2), (4, 1, "test", 3), (3, 1, "test", 3), (5, 2, "train", 2)],
        "order_id long, user_id long, eval_set string, order_number int",
    )
    assert [tuple(r) for r in recommend.open_orders(orders).collect()] == [(1, 4)]
    catalog = spark.createDataFrame([(7, "Pears", 1, None), (8, None, 999, 2)], "product_id long, product_name string, aisle_id long, department_id long")
    aisles = spark.createDataFrame([(1, "fruit")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(2, "produce")], "department_id long, department string")
    asked = spark.createDataFrame([(7,), (8,), (9,)], "product_id long")
    named = recommend.with_catalog_names(asked, catalog, aisles, departments).collect()
    assert sorted(map(str, map(tuple, named))) == sorted(map(str, [(7, "Pears", "fruit", None), (8, None, None, "produce"), (9, None, None, None)]))


def test_pairs_with_a_large_basket_and_a_staple(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 20)
    orders = {1: set(range(60))} | {i: {7, 100 + i, i % 5} for i in range(2, 40)}
    lines = [(o, p) for o, products in orders.items() for p in products] * 2
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), per_thousand=50).collect()
    count = lambda *ps: sum(set(ps) <= products for products in orders.values())
    every = sorted({p for _, p in lines})
    want = {(a, b): count(a, b) for a, b in combinations(every, 2) if count(a, b) * 1000 >= 50 * len(orders)}
    assert {(r.product_a, r.product_b): r.n_both for r in found} == want and want
    for r in found:
        assert (r.n_a, r.n_b) == (count(r.product_a), count(r.product_b))
        assert r.lift == pytest.approx(r.n_both * len(orders) / (r.n_a * r.n_b))


def labelled(spark):
    # Made-up rows: the more recent purchases, the likelier a product is bought again.
    names = "user_id long, product_id long, total_buy_n5 int, order_ratio_by_chance_n5 double, "
    rows = [(u, p, p % 6, (p % 6) / 5, 30, None if p % 7 == 0 else 5.0, int((u * 7 + p * 13) % 10 < p % 6)) for u in range(20) for p in range(30)]
    return spark.createDataFrame(rows, names + "useritem_order_days_max_n5 int, useritem_order_days_min_n5 double, y int")


def test_a_stopped_search_goes_on(spark, monkeypatch):
    train, path, asked = labelled(spark), scratch_path(spark, "search"), []
    grid = {"shallow": (False, M.BoostingParams(n_trees=3, max_depth=1)), "equal": (True, M.BoostingParams(n_trees=3, min_gain=5.0))}
    fit = M._validation_areas

    def stops_after_one(counts, fits, candidates):
        if asked:
            raise RuntimeError("stopped for the test")
        asked.append(fits)
        return fit(counts, fits, candidates)

    monkeypatch.setattr(M, "FITS_AT_ONCE", 3)
    monkeypatch.setattr(M, "_validation_areas", stops_after_one)
    with pytest.raises(RuntimeError):
        M.cross_validate(train, k=2, candidates=grid, path=path)

    later = []
    monkeypatch.setattr(M, "_validation_areas", lambda counts, fits, candidates: later.extend(fits) or fit(counts, fits, candidates))
    results = M.cross_validate(train, k=2, candidates=grid, path=path).collect()
    assert later == [("equal", 1)] and len(results) == 4
    assert all(0.6 < r.auc <= 1 and r.n_validation == 300 for r in results)


def test_a_least_gain_stops_splits(spark):
    train = labelled(spark)
    free, strict = (M.fit_boosted_trees(train, M.BoostingParams(n_trees=5, min_gain=g)) for g in (0.0, 1e9))
    assert (free.trees.feature >= 0).any() and not (strict.trees.feature >= 0).any()
    few = M.fit_boosted_trees(train.limit(0))
    assert {r.probability for r in M.predict_proba(few, train).select("probability").distinct().collect()} == {0.5}


def test_equal_classes_are_drawn_without_replacement():
    import numpy as np

    positive, rows = np.array([3.0, 0, 2]), np.array([3.0, 40, 60])
    for seed in range(20):
        drawn_positive, drawn = M._equal_classes(positive, rows, seed)
        assert drawn_positive.tolist() == positive.tolist() and drawn.sum() == 10 and (drawn <= rows).all()
