"""Input cleaning shared by every history operator.

The delivered order table repeats some rows verbatim, spells ``eval_set``
with stray case and blanks, and stores some missing gaps as NaN. The line
tables hold orphan lines (no order row) and lines filed under the wrong
evaluation set. The rules here are the single definition of which rows
count:

- identical order rows count once (rows that share an ``order_id`` are copies);
- ``eval_set`` is compared trimmed and in lower case;
- a NaN gap is a NULL gap;
- a line counts only if its order row exists with the eval set of the
  line's table (``prior`` lines need a prior order, ``train`` lines a train order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.tables import dealt

PRIOR = "prior"
TRAIN = "train"
TEST = "test"


def normalized_eval_set(col: str | Column = "eval_set") -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def nan_to_null(col: str | Column) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(col), col)


def clean_orders(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order id with a normalised ``eval_set`` and NaN gaps as NULL.

    ``eval_set`` is one of prior, train, test, or NULL for any other value.
    The de-duplication is a hash aggregate on ``order_id``: the evaluation
    set travels through it as a small integer code (a string would force a
    sort-based aggregate), and the line join that follows is keyed on
    ``order_id`` too, so it can reuse that partitioning. ``partitions`` shuffles
    the rows in that many parts first, for tables with too many orders to a task.
    """
    norm = normalized_eval_set("eval_set")
    code = F.when(norm == PRIOR, 1).when(norm == TRAIN, 2).when(norm == TEST, 3)
    coded = orders.select(
        "order_id",
        "user_id",
        code.alias("_eval"),
        "order_number",
        "order_dow",
        "order_hour_of_day",
        nan_to_null("days_since_prior_order").alias("days_since_prior_order"),
    )
    deduped = (dealt(coded, partitions, "order_id") if partitions else coded).dropDuplicates(["order_id"])
    label = F.when(F.col("_eval") == 1, PRIOR).when(F.col("_eval") == 2, TRAIN)
    label = label.when(F.col("_eval") == 3, TEST)
    return deduped.select(
        "order_id",
        "user_id",
        label.alias("eval_set"),
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    )
