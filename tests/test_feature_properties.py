"""Property test: the Spark feature job against a plain-Python statement of
the rules, on random histories (several users per example, holes, NULL
and NaN gaps, repeated rows and lines, orphan lines, train and test users)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.operators.history import PreparedHistory, reorder_features
from tests import golden


def python_features(orders, prior, train, n=5):
    """Expected rows keyed by (user, product): (y, total, ratio, by_chance, max, min)."""
    clean = {o[0]: o for o in orders}
    by_user = {}
    for oid, user, ev, num, _, _, gap in clean.values():
        if gap is not None and math.isnan(gap):
            gap = None
        by_user.setdefault(user, []).append((oid, ev.strip().lower(), num, gap))
    prior_orders = {
        oid: (u, num) for u, rows in by_user.items() for oid, ev, num, _ in rows if ev == "prior"
    }
    train_orders = {oid: u for u, rows in by_user.items() for oid, ev, _, _ in rows if ev == "train"}
    anchor = {
        u: max(num for _, ev, num, _ in rows if ev == "prior")
        for u, rows in by_user.items()
        if any(ev == "prior" for _, ev, _, _ in rows)
    }
    pairs = {}
    for oid, product, *_ in prior:
        if oid in prior_orders:
            u, num = prior_orders[oid]
            pairs.setdefault((u, product), []).append(anchor[u] - num + 1)
    bought_train = {(train_orders[oid], p) for oid, p, *_ in train if oid in train_orders}
    out = {}
    for (u, p), rs in pairs.items():
        d = []
        for k in range(1, n + 1):
            gaps = [g for _, _, num, g in by_user[u] if num == anchor[u] - k + 1]
            d.append(gaps[0] if gaps else None)
        total = sum(1 for r in rs if r <= n)
        ends = sorted({r for r in rs if r < n}) + [n]
        values, start = [], 1
        for e in ends:
            seg = d[start - 1 : e]
            if e == n:
                seg = seg[:-1] + [0.0 if d[n - 1] is None else d[n - 1]]
            values.append(None if any(x is None for x in seg) else float(sum(seg)))
            start = e + 1
        known = [v for v in values if v is not None]
        mx = max(known) if known else 0.0
        if d[n - 1] is None:
            head = [v for v in values[:-1] if v is not None]
            mn = min(head) if head else mx
        else:
            mn = None if values[-1] is None else min(known)
        chance = total / min(max(rs), n)
        out[(u, p)] = (int((u, p) in bought_train), total, total / n, chance, mx, mn)
    return out


gap_value = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 30).map(float))


@st.composite
def histories(draw):
    orders, prior, train = [], [], []
    oid = 1
    for user in range(1, draw(st.integers(1, 6)) + 1):
        count = draw(st.integers(2, 9))
        numbers = list(range(1, count + 1))
        if count > 3 and draw(st.booleans()):
            numbers.remove(draw(st.sampled_from(numbers[1:-1])))  # a hole in the numbering
        last = draw(st.sampled_from(["train", "test", " Train", "TEST "]))
        for i, num in enumerate(numbers):
            is_last = i == len(numbers) - 1
            ev = last if is_last else draw(st.sampled_from(["prior", "prior", "PRIOR", " prior"]))
            gap = None if num == 1 else draw(gap_value)
            row = (oid, user, ev, num, 0, 0, gap)
            orders.append(row)
            if draw(st.integers(0, 9)) == 0:
                orders.append(row)  # a repeated order row
            for product in draw(st.lists(st.integers(1, 6), max_size=4)):
                line = (oid, product, 1, 0)
                if not is_last:
                    prior.append(line)
                elif ev.strip().lower() == "train":
                    train.append(line)
                if draw(st.integers(0, 9)) == 0:
                    (train if is_last else prior).append(line)  # a repeated line
            oid += 1
    prior.append((10_000, 1, 1, 0))  # an orphan line
    return orders, prior, train


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(data=histories())
def test_matches_plain_python(spark, data):
    orders, prior, train = data
    rows = reorder_features(PreparedHistory.of(golden.history(spark, orders, prior, train))).collect()
    got = {
        (r.user_id, r.product_id): (
            r.y,
            r.total_buy_n5,
            r.total_buy_ratio_n5,
            r.order_ratio_by_chance_n5,
            r.useritem_order_days_max_n5,
            r.useritem_order_days_min_n5,
        )
        for r in rows
    }
    want = python_features(orders, prior, train)
    assert set(got) == set(want)
    for key, w in want.items():
        for a, b in zip(got[key], w):
            if a is None or b is None:
                assert a is None and b is None, (key, got[key], w)
            else:
                assert math.isclose(a, b, rel_tol=1e-12), (key, got[key], w)
    for g in got.values():
        if g[5] is not None:
            assert g[5] <= g[4]


def test_hot_user_and_hot_product(spark):
    """One user holds most orders and one product most lines; results stay exact."""
    import random

    rnd = random.Random(11)
    orders, prior, train = [], [], []
    oid = 1
    for user, count in [(1, 400)] + [(u, rnd.randint(2, 7)) for u in range(2, 40)]:
        for num in range(1, count + 1):
            last = num == count
            ev = ("train" if user % 2 else "test") if last else "prior"
            gap = None if num == 1 else float(rnd.randint(0, 30))
            orders.append((oid, user, ev, num, 0, 0, gap))
            for product in {7} | {rnd.randint(1, 50) for _ in range(rnd.randint(0, 4))}:
                if not last:
                    prior.append((oid, product, 1, 0))
                elif ev == "train":
                    train.append((oid, product, 1, 0))
            oid += 1
    h = golden.history(spark, orders, prior, train)
    rows = reorder_features(PreparedHistory.of(h)).collect()
    want = python_features(orders, prior, train)
    got = {
        (r.user_id, r.product_id): (
            r.y, r.total_buy_n5, r.total_buy_ratio_n5, r.order_ratio_by_chance_n5,
            r.useritem_order_days_max_n5, r.useritem_order_days_min_n5,
        )
        for r in rows
    }
    assert got.keys() == want.keys()
    for key, w in want.items():
        for a, b in zip(got[key], w):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (key, got[key], w)
