import os
import time

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.session import scratch_path
from basketlens.sources.csv_ingest import add_row_index, ingest_csv_dir, normalize_columns
from basketlens.sources.sinks import append_table, export_csv, materialize, read_features, stored, write_table
from tests import golden


def test_feature_csv_round_trip_keeps_values(spark):
    f = reorder_features(PreparedHistory.of(golden.history(spark)))
    users = dict(golden.USERS)
    gaps = list(users[1][0])
    gaps[5] = None
    users[1] = (gaps, "train")
    with_null = reorder_features(PreparedHistory.of(golden.history(spark, golden.order_rows(users))))
    rows = f.unionByName(with_null.where("useritem_order_days_min_n5 IS NULL").withColumn("user_id", F.lit(9)))
    path = scratch_path(spark, "csv")
    export_csv(rows, path)
    back = read_features(spark, path)
    assert back.schema == schemas.FEATURES
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert back.where("up_pair = '001-00001'").count() == 1


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`order id` int, `user id` int")
    assert normalize_columns(df).columns == ["order_id", "user_id"]
    assert normalize_columns(normalize_columns(df)).columns == ["order_id", "user_id"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_add_row_index_dense_and_partition_free(spark):
    rows = [(i % 50, i) for i in range(400)] + [(7, 7)] * 5
    df = spark.createDataFrame(rows, "order_id long, v long")
    a = add_row_index(df.repartition(5), "order_id").collect()
    assert sorted(r["index"] for r in a) == list(range(1, len(rows) + 1))
    assert [r.order_id for r in sorted(a, key=lambda r: r["index"])] == sorted(r[0] for r in rows)


def test_ingest_folder(spark):
    folder = scratch_path(spark, "delivered").removeprefix("file:")
    os.makedirs(folder)
    # Made-up delivery for the test: quoted commas, doubled quotes, blanks,
    # accents, an empty field, a spaced header and a stray text file.
    with open(os.path.join(folder, "products.csv"), "w", encoding="utf-8") as fh:
        fh.write("product id,product_name,aisle_id,department_id\n")
        fh.write('1,"Milk, whole",3,4\n')
        fh.write('2,"Say ""cheese""",,4\n')
        fh.write('3,  Crème brûlée  ,5,\n')
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    out = scratch_path(spark, "tables")
    report = ingest_csv_dir(spark, folder, out, mode="append").collect()
    assert [(r.table_name, r.n_rows, r.n_columns) for r in report] == [("products", 3, 5)]
    t = spark.read.parquet(f"{out}/products").orderBy("index").collect()
    assert [r.product_name for r in t] == ["Milk, whole", 'Say "cheese"', "  Crème brûlée  "]
    assert t[1].aisle_id is None and t[2].department_id is None
    assert [r["index"] for r in t] == [1, 2, 3]
    again = ingest_csv_dir(spark, folder, out, mode="append").collect()
    assert again[0].n_rows == 6
    stored = spark.read.parquet(f"{out}/products")
    assert sorted(r["index"] for r in stored.collect()) == list(range(1, 7))
    over = ingest_csv_dir(spark, folder, out, mode="overwrite").collect()
    assert over[0].n_rows == 3


def test_append_and_overwrite(spark):
    df = spark.createDataFrame(golden.order_rows(), schemas.ORDERS)
    path = scratch_path(spark, "append")
    write_table(df, path, "errorifexists")
    append_table(df, path)
    assert spark.read.parquet(path).count() == 2 * df.count()
    append_table(df, path, mode="overwrite")
    assert spark.read.parquet(path).count() == df.count()


def test_materialize_replaces(spark):
    f = reorder_features(PreparedHistory.of(golden.history(spark)))
    first = materialize(f, "features_test", "derived_test")
    assert first.count() == len(golden.EXPECTED)
    again = materialize(f, "features_test", "derived_test")
    assert again.count() == len(golden.EXPECTED)
    assert spark.table("features_test").count() == len(golden.EXPECTED)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept = shuffles(), spark.conf.get(setting)
    stored(spark.range(1000).repartition(3, "id"), "shuffled-numbers")
    until = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < until:  # files are removed in the background
        time.sleep(0.2)
    assert not shuffles() - before and spark.conf.get(setting) == kept
