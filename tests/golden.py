"""A small hand-made order history with hand-derived expected features.

Five users; ``order_id = user_id * 100 + order_number``. Lines of a
user's last order go to the train table when that order is a train
order, all other lines to the prior table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketlens import schemas
from basketlens.sources.tables import OrderHistory

# user_id -> (gaps from order 1 to the last order, eval_set of the last order)
USERS = {
    1: ([None, 10, 3, 7, 14, 30, 5, 9], "train"),
    22: ([None, 4, 6, 8, 2, 11], "train"),
    333: ([None, 12, 0, 30], "test"),
    4444: ([None, 7], "train"),
    55555: ([None, 9, 1, 20, 3], "train"),
}

# (user_id, product_id) -> order numbers holding the product
PURCHASES = {
    (1, 1): [1, 2, 3, 4, 5, 6, 7, 8],
    (1, 20): [4, 6],
    (1, 300): [1, 8],
    (1, 4000): [7],
    (1, 50000): [3],
    (1, 6): [8],
    (22, 1): [1],
    (22, 20): [2, 5, 6],
    (22, 300): [3],
    (22, 4000): [4],
    (333, 1): [1],
    (333, 20): [1, 2, 3],
    (333, 300): [2],
    (4444, 1): [1, 2],
    (55555, 1): [1, 4, 5],
    (55555, 20): [2, 3],
}

# (user, product) -> (up_pair, y, total, ratio, by_chance, max, min)
EXPECTED = {
    (1, 1): ("001-00001", 1, 5, 1.0, 1.0, 30.0, 3.0),
    (1, 20): ("001-000020", 0, 2, 0.4, 0.5, 35.0, 3.0),
    (1, 300): ("001-000300", 1, 0, 0.0, 0.0, 59.0, 59.0),
    (1, 4000): ("001-004000", 0, 1, 0.2, 1.0, 54.0, 5.0),
    (1, 50000): ("001-050000", 0, 1, 0.2, 0.2, 59.0, 59.0),
    (22, 1): ("0022-00001", 0, 1, 0.2, 0.2, 20.0, 20.0),
    (22, 20): ("0022-000020", 1, 2, 0.4, 0.5, 18.0, 2.0),
    (22, 300): ("0022-000300", 0, 1, 0.2, 1 / 3, 16.0, 16.0),
    (22, 4000): ("0022-004000", 0, 1, 0.2, 0.5, 10.0, 10.0),
    (333, 1): ("00333-00001", 0, 1, 0.2, 1 / 3, 0.0, 0.0),
    (333, 20): ("00333-000020", 0, 3, 0.6, 1.0, 12.0, 0.0),
    (333, 300): ("00333-000300", 0, 1, 0.2, 0.5, 12.0, 12.0),
    (4444, 1): ("004444-00001", 1, 1, 0.2, 1.0, 0.0, 0.0),
    (55555, 1): ("055555-00001", 1, 2, 0.4, 0.5, 20.0, 20.0),
    (55555, 20): ("055555-000020", 0, 2, 0.4, 2 / 3, 21.0, 9.0),
}


def order_rows(users=USERS):
    rows = []
    for user, (gaps, last) in users.items():
        for number, gap in enumerate(gaps, start=1):
            eval_set = last if number == len(gaps) else "prior"
            gap = None if gap is None else float(gap)
            rows.append((user * 100 + number, user, eval_set, number, 0, 0, gap))
    return rows


def line_rows(users=USERS, purchases=PURCHASES):
    prior, train = [], []
    for (user, product), numbers in purchases.items():
        gaps, last = users[user]
        for number in numbers:
            row = (user * 100 + number, product, 1, 0)
            if number == len(gaps):
                if last == "train":
                    train.append(row)
            else:
                prior.append(row)
    return prior, train


def history(spark: SparkSession, orders=None, prior=None, train=None) -> OrderHistory:
    orders = order_rows() if orders is None else orders
    default_prior, default_train = line_rows()
    prior = default_prior if prior is None else prior
    train = default_train if train is None else train
    return OrderHistory(
        orders=spark.createDataFrame(orders, schemas.ORDERS),
        prior=spark.createDataFrame(prior, schemas.LINES),
        train=spark.createDataFrame(train, schemas.LINES),
    )
