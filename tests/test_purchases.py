"""Context features and catalog rates on rows worked out by hand."""
from basketlens.operators.history import PreparedHistory, rolling_training_rows

ORDERS = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double"
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"


def history(spark, orders, lines):
    rows = [(o, u, e, n, 0, 0, gap) for o, u, e, n, gap in orders]
    delivered = [(o, p, 1, 0) for o, p in lines]
    return PreparedHistory(spark.createDataFrame(rows, ORDERS), spark.createDataFrame(delivered, LINES), spark.createDataFrame([], LINES))


def small(spark):
    nan = float("nan")
    orders = [(1, 1, "prior", 1, None), (2, 1, " Prior", 2, 4.0), (4, 1, "prior", 4, nan), (5, 1, "PRIOR", 5, 8.0), (6, 1, "train", 6, 1.0), (7, 2, "prior", 1, None)]
    # Order 3 has no row, order 5 no lines, and order 2 lists product 10 twice; order 6 isn't a prior one.
    lines = [(1, 11), (2, 10), (2, 10), (3, 10), (4, 10), (4, 11), (6, 10), (7, 10)]
    return history(spark, orders + orders[:1], lines)


def test_training_rows_never_see_their_target_or_later_orders(spark):
    orders = [(n, 1, "prior", n, None if n == 1 else float(n)) for n in range(1, 8)]
    lines = [(1, 10), (2, 11), (3, 10), (5, 11), (6, 10), (7, 12)]
    features = lambda kept: {
        (r.order_id, r.product_id): tuple(r)[5:]
        for r in rolling_training_rows(history(spark, orders[:kept], [x for x in lines if x[0] <= kept])).collect()
    }
    whole = features(7)
    assert sorted(whole) == [(2, 10), (3, 10), (3, 11), (5, 10), (5, 11), (6, 10), (6, 11), (7, 10), (7, 11)]
    early = features(5)
    assert early == {key: value for key, value in whole.items() if key[0] <= 5}
