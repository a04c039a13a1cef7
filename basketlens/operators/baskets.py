"""Market basket analysis: products that share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import scratch_path

LARGE_BASKET = 200  # products from which on a basket's pairs are formed by several tasks


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b) for every two products of each basket, ``a`` below ``b``.

    ``baskets`` has an array of different products in ascending order. Each
    product of a large basket becomes a row of its own and is dealt to any task.
    """
    later = F.expr("slice(products, at + 2, size(products))")
    per_product = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    first = per_product.where(F.col("at") < F.size("products") - 1).select("product_a", later.alias("later"), F.size("products").alias("n"))
    small = first.where(F.col("n") < LARGE_BASKET)
    large = first.where(F.col("n") >= LARGE_BASKET).repartition("product_a", "later")
    return small.unionByName(large).select("product_a", F.explode("later").alias("product_b"))


def products_bought_together(lines: DataFrame, per_thousand: int = 1) -> DataFrame:
    """Product pairs found in at least ``per_thousand`` of a thousand baskets, with support and lift.

    ``lines`` has (order_id, product_id); repeated lines count once. A pair is
    no more frequent than either of its products, so rare products are left out
    before pairs are formed: with ten products to a basket, at most some
    10,000 / ``per_thousand`` products stay, however large the catalog is.
    """
    bought = _stored(lines.select("order_id", "product_id").distinct(), "baskets")
    n = F.col("n_baskets")
    total = bought.agg(F.count_distinct("order_id").alias("n_baskets"))  # one row
    with_total = lambda counts: counts.join(F.broadcast(total), how="inner", on=F.lit(True))
    enough = lambda count: F.col(count) * 1000 >= n * per_thousand
    products = bought.groupBy("product_id").agg(F.count("*").alias("n_one"))
    frequent = _stored(with_total(products).where(enough("n_one")), "frequent-products")

    kept = bought.join(frequent.select("product_id"), "product_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    both = pairs_in_baskets(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("n_both"))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("n_one").alias("n_a"), "n_baskets")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("n_one").alias("n_b"))
    pairs = both.join(a, "product_a").where(enough("n_both")).join(b, "product_b")
    share = lambda part, whole: F.col(part).cast("double") / whole
    return pairs.select(
        "product_a", "product_b", "n_a", "n_b", "n_both",
        share("n_both", n).alias("support"),
        share("n_both", F.col("n_a")).alias("confidence_ab"),
        share("n_both", F.col("n_b")).alias("confidence_ba"),
        (share("n_both", F.col("n_a")) * n / F.col("n_b")).alias("lift"),
    )
