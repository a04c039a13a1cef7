import math

import pytest

from basketlens.operators.history import PreparedHistory, reorder_features
from tests import golden


def _rows(df):
    return {(r.user_id, r.product_id): r for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_golden_rows(spark):
    got = _rows(reorder_features(PreparedHistory.of(golden.history(spark))))
    assert set(got) == set(golden.EXPECTED)
    for key, (up, y, total, ratio, chance, mx, mn) in golden.EXPECTED.items():
        r = got[key]
        assert r.up_pair == up, key
        assert r.y == y, key
        assert r.total_buy_n5 == total, key
        assert _close(r.total_buy_ratio_n5, ratio), key
        assert _close(r.order_ratio_by_chance_n5, chance), key
        assert _close(r.useritem_order_days_max_n5, mx), key
        assert _close(r.useritem_order_days_min_n5, mn), key


def test_schema(spark):
    df = reorder_features(PreparedHistory.of(golden.history(spark)))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("user_id", "bigint"),
        ("product_id", "bigint"),
        ("up_pair", "string"),
        ("y", "int"),
        ("total_buy_n5", "bigint"),
        ("total_buy_ratio_n5", "double"),
        ("order_ratio_by_chance_n5", "double"),
        ("useritem_order_days_max_n5", "double"),
        ("useritem_order_days_min_n5", "double"),
    ]


def test_key_collision(spark):
    orders = [(1234 * 10 + 1, 1234, "prior", 1, 0, 0, None), (1234 * 10 + 2, 1234, "train", 2, 0, 0, 3.0),
              (5, 1001234, "prior", 1, 0, 0, None), (6, 1001234, "train", 2, 0, 0, 3.0)]
    prior = [(12341, 1, 1, 0), (5, 1, 1, 0)]
    df = reorder_features(PreparedHistory.of(golden.history(spark, orders, prior, [])))
    rows = df.collect()
    assert len(rows) == 2
    assert {r.up_pair for r in rows} == {"001234-00001"}


def test_missing_gap(spark):
    users = dict(golden.USERS)
    gaps = list(users[1][0])
    gaps[5] = None  # gap of order 6
    users[1] = (gaps, "train")
    h = golden.history(spark, golden.order_rows(users))
    got = _rows(reorder_features(PreparedHistory.of(h)))
    r = got[(1, 4000)]
    assert r.useritem_order_days_max_n5 == 5.0
    assert r.useritem_order_days_min_n5 is None


def test_duplicate_line_and_order_row(spark):
    orders = golden.order_rows()
    orders = orders + [orders[3]]  # a repeated order row
    prior, train = golden.line_rows()
    prior = prior + [(107, 4000, 1, 0)]  # a repeated line
    got = _rows(reorder_features(PreparedHistory.of(golden.history(spark, orders, prior, train))))
    r = got[(1, 4000)]
    assert r.total_buy_n5 == 2
    assert r.order_ratio_by_chance_n5 == 2.0
    assert r.useritem_order_days_max_n5 == 54.0 and r.useritem_order_days_min_n5 == 5.0
    assert len(got) == len(golden.EXPECTED)


def test_dirty_eval_set_and_nan(spark):
    orders = [
        (r[0], r[1], (" Prior" if r[2] == "prior" else r[2].upper() + " "), *r[3:6],
         (float("nan") if r[6] is None else r[6]))
        for r in golden.order_rows()
    ]
    got = _rows(reorder_features(PreparedHistory.of(golden.history(spark, orders))))
    assert set(got) == set(golden.EXPECTED)
    assert got[(1, 20)].useritem_order_days_max_n5 == 35.0


def test_labeled_only(spark):
    df = reorder_features(PreparedHistory.of(golden.history(spark)), labeled_only=True)
    users = {r.user_id for r in df.collect()}
    assert users == {1, 22, 4444, 55555}
