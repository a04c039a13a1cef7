"""Row and column selection on any DataFrame: subsets, dropped features,
ordered output and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.ranking import dense_index


def filter_subset(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; text is compared trimmed and in lower case.

    Rows are returned unchanged (the column keeps its delivered spelling).
    The predicate is a plain column comparison, so it reaches the scan when
    ``col`` is not text.
    """
    if isinstance(df.schema[col].dataType, T.StringType):
        return df.where(F.lower(F.trim(F.col(col))) == str(value).strip().lower())
    return df.where(F.col(col) == F.lit(value))


def drop_features(df: DataFrame, cols: Sequence[str] = ("total_buy_ratio_n5",)) -> DataFrame:
    """``df`` without ``cols`` (e.g. a feature that is a fixed multiple of another)."""
    return df.drop(*cols)


def sort_rows(
    df: DataFrame, by: Sequence[str] = ("user_id", "product_id"), position: str | None = "position"
) -> DataFrame:
    """Rows in ascending ``by`` order, with their 1-based ``position`` when named.

    A global sort is a range-partitioned shuffle; the position comes from
    per-partition counts, never from a one-partition window, and the rows stay
    in the order of the sorted partitions.
    """
    if position is None:
        return df.orderBy(*by)
    return dense_index(df, list(by), name=position)


def preview(df: DataFrame, order_by: Sequence[str] = ("user_id", "product_id"), n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
