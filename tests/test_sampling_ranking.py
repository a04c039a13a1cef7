import random

import duckdb
from pyspark.sql import functions as F

from basketlens.functions.hashing import seeded_hash
from basketlens.functions.ranking import dense_index, hash_rank, running_sums
from basketlens.operators.sampling import holdout_split, stratified_folds, undersample


def _pairs(spark, n=3000, pos_rate=0.1, seed=1):
    rnd = random.Random(seed)
    rows = [(u, p, int(rnd.random() < pos_rate)) for u in range(1, n // 10 + 1) for p in range(1, 11)]
    return spark.createDataFrame(rows, "user_id long, product_id long, y int")


def test_hash_matches_duckdb_formula(spark):
    got = spark.range(1).select(seeded_hash(42, "holdout:user_id,product_id", F.lit(1), F.lit(20))).first()[0]
    want = duckdb.sql(
        "SELECT ('0x' || substr(md5('42:holdout:user_id,product_id:1:20'), 1, 8))::BIGINT"
    ).fetchall()[0][0]
    assert got == want


def test_holdout_is_stable_and_sized(spark):
    df = _pairs(spark)
    a = {(r.user_id, r.product_id): r.split for r in holdout_split(df).collect()}
    b = {(r.user_id, r.product_id): r.split for r in holdout_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 3 * (0.21 / len(a)) ** 0.5
    other = {(r.user_id, r.product_id): r.split for r in holdout_split(df, seed=7).collect()}
    assert other != a


def test_holdout_by_user_keeps_users_whole(spark):
    s = holdout_split(_pairs(spark), keys=("user_id",))
    per_user = s.groupBy("user_id").agg(F.count_distinct("split").alias("k"))
    assert per_user.where("k > 1").count() == 0


def test_undersample_equal_classes_no_repeats(spark):
    df = _pairs(spark)
    out = undersample(df)
    counts = {r.y: r["count"] for r in out.groupBy("y").count().collect()}
    n1 = df.where("y = 1").count()
    assert counts == {0: n1, 1: n1}
    assert out.select("user_id", "product_id").distinct().count() == out.count()
    again = undersample(df.repartition(5))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_undersample_one_class_gives_nothing(spark):
    df = _pairs(spark, pos_rate=0.0)
    assert undersample(df).count() == 0


def test_folds_balanced_per_class(spark):
    folds = stratified_folds(_pairs(spark), k=5)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        c = [r["count"] for r in sizes if r.y == y]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_hash_rank_matches_sort(spark):
    rows = [(i % 2, random.Random(i).randrange(2**32), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "c int, h long, k long")
    got = {(r.c, r.k): r["rank"] for r in hash_rank(df, ["c"], "h", ["k"]).collect()}
    for c in (0, 1):
        ordered = sorted((h, k) for cc, h, k in rows if cc == c)
        for i, (_, k) in enumerate(ordered, start=1):
            assert got[(c, k)] == i


def test_running_sums_descending(spark):
    rows = [(float(s), s % 3) for s in range(500)]
    df = spark.createDataFrame(rows, "s double, v long")
    got = {r.s: r.cum_v for r in running_sums(df, "s", ["v"], descending=True).collect()}
    total = 0
    for s, v in sorted(rows, reverse=True):
        total += v
        assert got[s] == total


def test_dense_index_with_ties(spark):
    rows = [(i % 37, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, tag string").repartition(6)
    out = dense_index(df, ["k"], "idx").collect()
    assert sorted(r.idx for r in out) == list(range(1, 1001))
    by_idx = sorted(out, key=lambda r: r.idx)
    assert [r.k for r in by_idx] == sorted(r[0] for r in rows)
