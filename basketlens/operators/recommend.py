"""Lists of suggested products, and how much of what users bought they catch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import TEST


def top_products(scored: DataFrame, score: str, k: int = 10) -> DataFrame:
    """The ``k`` rows of each user with the highest ``score``, with their ``rank`` from 1.

    Ties go to the lower product_id. Spark cuts the rows to ``k`` per user
    before it shuffles them.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc_nulls_last(score), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def open_orders(orders: DataFrame) -> DataFrame:
    """(user_id, order_id): each user's latest test order, out of cleaned orders."""
    tests = orders.where(F.col("eval_set") == TEST)
    latest = tests.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("latest"))
    return latest.select("user_id", "latest.order_id")


def with_catalog_names(products: DataFrame, catalog: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Add product_name, aisle and department; NULL where an id is missing or unknown."""
    named = products.join(catalog.select("product_id", "product_name", "aisle_id", "department_id"), "product_id", "left")
    return named.join(aisles, "aisle_id", "left").join(departments, "department_id", "left").drop("aisle_id", "department_id")


def hit_rates(scored: DataFrame, methods: dict[str, str], k: int = 10, label: str = "y") -> DataFrame:
    """How many of the products bought again the users' top 1 to ``k`` suggestions hold.

    ``methods`` gives the score column of each method. One row per method and
    length of the lists: n_listed, n_hits, n_reordered (all rows with label 1),
    precision and recall, NULL where there is nothing to divide by.
    """
    spark = scored.sparkSession
    hits = F.count_if(F.col(label) == 1)
    by_rank = [
        top_products(scored, score, k).groupBy("rank").agg(F.count("*").alias("n"), hits.alias("hits")).withColumn("method", F.lit(name))
        for name, score in methods.items()
    ]
    # A place in the list counts for all lists that are at least that long.
    reached = reduce(DataFrame.unionByName, by_rank).select("method", F.explode(F.sequence("rank", F.lit(k))).alias("k"), "n", "hits")
    none = spark.createDataFrame([(name, n, 0, 0) for name in methods for n in range(1, k + 1)], "method string, k int, n long, hits long")
    totals = reached.unionByName(none).groupBy("method", "k").agg(F.sum("n").alias("n_listed"), F.sum("hits").alias("n_hits"))
    bought = scored.agg(hits.alias("n_reordered"))  # one row
    return totals.join(F.broadcast(bought), how="inner", on=F.lit(True)).select(
        "*",
        F.try_divide(F.col("n_hits").cast("double"), F.col("n_listed")).alias("precision"),
        F.try_divide(F.col("n_hits").cast("double"), F.col("n_reordered")).alias("recall"),
    )
