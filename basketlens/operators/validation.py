"""Checks of the delivered tables against the rules the feature job assumes.

Every offending row goes to the quarantine table with all its columns, its
table and its rule; the report counts from there, listing every rule even when
nothing offends. Inputs are only read. Identical rows are combined before each
shuffle, so a hot key never gathers its copies in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import PRIOR, TRAIN, normalized_eval_set

RULES = [
    "duplicate_order_row",
    "conflicting_order_id",
    "bad_eval_set",
    "order_number_hole",
    "missing_gap",
    "orphan_line",
    "unknown_product",
    "repeated_line",
    "empty_prior_order",
    "misfiled_line",
]

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _orders(rows: DataFrame, rule: str, n: F.Column) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.lit("user_orders").alias("source"), *ORDER_COLUMNS, n.cast("long").alias("n"))


def _lines(rows: DataFrame, rule: str | F.Column, n: F.Column) -> DataFrame:
    rule = F.lit(rule) if isinstance(rule, str) else rule
    return rows.select(rule.alias("rule"), "source", *LINE_COLUMNS, n.cast("long").alias("n"))


def _once_per(*unit: str) -> F.Column:
    """1 on the first row of each unit and 0 on its others."""
    rest = [c for c in ORDER_COLUMNS if c not in unit]
    return (F.row_number().over(Window.partitionBy(*unit).orderBy(*rest)) == 1).cast("long")


def quarantine(
    orders: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame
) -> DataFrame:
    """The offending rows: ``(rule, source, <order columns>, <line columns>, n)``.

    ``source`` names the table; columns of the other kind of table are NULL.
    ``n`` is what the row adds to its rule's count: the surplus copies for
    repeated rows, and 1 on a single row where the rule counts orders or users.
    """
    rows = orders.select(*ORDER_COLUMNS)
    normal = rows.withColumn("eval_set", normalized_eval_set())
    distinct = normal.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    duplicates = distinct.where(F.col("_copies") > 1)

    variants = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    conflicting = distinct.withColumn("_variants", variants).where(F.col("_variants") > 1)

    bad = rows.where(~F.col("eval_set").isin(PRIOR, TRAIN, "test") | F.col("eval_set").isNull())

    numbers = rows.groupBy(F.col("user_id").alias("_user")).agg(
        F.min("order_number").alias("_lo"),
        F.max("order_number").alias("_hi"),
        F.count_distinct("order_number").alias("_k"),
    )
    holes = numbers.where((F.col("_lo") != 1) | (F.col("_k") != F.col("_hi")))
    with_holes = distinct.join(holes, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")

    gap = F.col("days_since_prior_order")
    no_gap = distinct.where((F.col("order_number") > 1) & (gap.isNull() | F.isnan(gap)))

    unfilled = distinct.where(F.col("eval_set") == PRIOR).join(prior.select("order_id"), "order_id", "left_anti")

    lines = prior.select(*LINE_COLUMNS, F.lit("order_products__prior").alias("source"), F.lit(PRIOR).alias("_set")).unionByName(
        train.select(*LINE_COLUMNS, F.lit("order_products__train").alias("source"), F.lit(TRAIN).alias("_set"))
    )
    lines = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    order_sets = normal.groupBy("order_id").agg(F.collect_set("eval_set").alias("_sets"))
    located = lines.join(order_sets, "order_id", "left")
    misplaced = located.where(F.col("_sets").isNull() | ~F.array_contains("_sets", F.col("_set")))
    fault = F.when(F.col("_sets").isNull(), "orphan_line").otherwise("misfiled_line")

    unknown = lines.join(products.select("product_id"), "product_id", "left_anti")

    same_line = Window.partitionBy("source", "order_id", "product_id").orderBy("add_to_cart_order", "reordered")
    surplus = F.col("_copies") - (F.row_number().over(same_line) == 1).cast("long")
    repeated = lines.withColumn("_surplus", surplus).where(F.col("_surplus") > 0)

    parts = [
        _orders(duplicates, "duplicate_order_row", F.col("_copies") - 1),
        _orders(conflicting, "conflicting_order_id", _once_per("order_id")),
        _orders(bad, "bad_eval_set", F.lit(1)),
        _orders(with_holes, "order_number_hole", _once_per("user_id")),
        _orders(no_gap, "missing_gap", _once_per("order_id", "user_id")),
        _orders(unfilled, "empty_prior_order", _once_per("order_id", "user_id")),
        _lines(misplaced, fault, F.col("_copies")),
        _lines(unknown, "unknown_product", F.col("_copies")),
        _lines(repeated, "repeated_line", F.col("_surplus")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """``(rule, n_rows)`` for every rule, 0 where nothing offends."""
    rules = quarantined.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    counts = quarantined.groupBy("rule").agg(F.sum("n").alias("n_rows"))
    return rules.join(F.broadcast(counts), "rule", "left").select(
        "rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )
