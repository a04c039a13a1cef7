"""Fixed schemas of the delivered tables and of the feature table.

Reading with a declared schema avoids type guessing on CSV and makes a
Parquet scan independent of footer inference across thousands of files.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
    ]
)

AISLES = T.StructType(
    [T.StructField("aisle_id", T.LongType()), T.StructField("aisle", T.StringType())]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]
)

# Table name -> schema, for the six delivered tables.
TABLES = {
    "user_orders": ORDERS,
    "order_products__prior": LINES,
    "order_products__train": LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}

FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("up_pair", T.StringType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("total_buy_n5", T.LongType()),
        T.StructField("total_buy_ratio_n5", T.DoubleType()),
        T.StructField("order_ratio_by_chance_n5", T.DoubleType()),
        T.StructField("useritem_order_days_max_n5", T.DoubleType()),
        T.StructField("useritem_order_days_min_n5", T.DoubleType()),
    ]
)

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# The model's inputs, in the order the feature vector uses.
MODEL_FEATURES = [
    "total_buy_n5",
    "order_ratio_by_chance_n5",
    "useritem_order_days_max_n5",
    "useritem_order_days_min_n5",
]

# Columns of the feature table that carry values (label included).
VALUE_COLUMNS = [
    "y",
    "total_buy_n5",
    "total_buy_ratio_n5",
    "order_ratio_by_chance_n5",
    "useritem_order_days_max_n5",
    "useritem_order_days_min_n5",
]
