"""Per-user order windows and per-pair purchase statistics.

Everything here is keyed on the two ids ``(user_id, product_id)``; the
text key ``up_pair`` is only an output column.

Two anchors give a line its recency:

- the *order anchor* ``m``: the user's highest prior order number. Slot
  ``k`` is order ``m - k + 1``. The feature table uses this anchor.
- the *line anchor* ``M``: the highest number of a prior order that holds
  one of the user's prior lines. Recency ``r = 1 + M - order_number``.
  They differ only when the user's last prior order has no lines.

Plan shape (the same for all operators): orders are de-duplicated on
``order_id``; a per-user aggregate (map-side combined) gives the anchors;
the anchors are attached to the (smaller) order table by ``user_id`` and
the lines then meet their order on ``order_id``, so every line arrives
at the user's other lines already knowing its slot. Pairs are then
aggregated and meet the user's window without another shuffle. A product
that everybody buys is spread like its buyers. Where there are many lines,
both shuffles have a fixed number of partitions, so that a task's memory
doesn't grow with the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.gaps import gap_max, gap_min, run_values
from basketlens.functions.keys import pair_key
from basketlens.operators.cleaning import PRIOR, TRAIN, clean_orders
from basketlens.sources.tables import OrderHistory, dealt

WINDOW = 5


def _slot_columns(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(1, n + 1)]


@dataclass
class PreparedHistory:
    """Cleaned orders and lines with both recency anchors.

    Build it once per input and derive any number of operators from it;
    each derived frame is still a lazy plan.
    """

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    partitions: int | None = None

    @classmethod
    def of(cls, history: OrderHistory) -> PreparedHistory:
        return cls(history.orders, history.prior, history.train, history.partitions)

    def by_order(self, lines: DataFrame, *keys: str) -> DataFrame:
        """``lines`` ready to meet their orders: many are shuffled in small parts, few as Spark likes."""
        return dealt(lines, self.partitions, "order_id", *keys) if self.partitions else lines

    def by_user(self, rows: DataFrame) -> DataFrame:
        """``rows`` with all those of a user in one task."""
        return dealt(rows, self.partitions, "user_id")

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.orders, self.partitions)

    @cached_property
    def anchors(self) -> DataFrame:
        """Per user: ``order_anchor`` (m), ``line_anchor`` (M) and ``has_train``."""
        holds_line = (
            self.prior.select("order_id").distinct().withColumn("_has_line", F.lit(True))
        )
        o = self.clean_orders.join(holds_line, "order_id", "left")
        is_prior = F.col("eval_set") == PRIOR
        return o.groupBy("user_id").agg(
            F.max(F.when(is_prior, F.col("order_number"))).alias("order_anchor"),
            F.max(F.when(is_prior & F.col("_has_line"), F.col("order_number"))).alias("line_anchor"),
            F.max(F.col("eval_set") == TRAIN).alias("has_train"),
        )

    @cached_property
    def order_anchor(self) -> DataFrame:
        """Per user: ``order_anchor`` and ``has_train`` only (no line scan needed)."""
        o = self.clean_orders
        return o.groupBy("user_id").agg(
            F.max(F.when(F.col("eval_set") == PRIOR, F.col("order_number"))).alias("order_anchor"),
            F.max(F.col("eval_set") == TRAIN).alias("has_train"),
        )

    def orders_with(self, anchors: DataFrame) -> DataFrame:
        """Cleaned orders carrying their user's anchors."""
        orders = self.by_user(self.clean_orders) if self.partitions else self.clean_orders
        return orders.join(anchors, "user_id", "inner")

    def lines(self, anchors: DataFrame, with_train: bool = False) -> DataFrame:
        """Counted lines joined to their order, carrying the anchors.

        Prior lines need a prior order and train lines a train order; lines
        with no such order are dropped, repeats are kept. ``is_train`` marks
        the source table.
        """
        lines = self.prior.select("order_id", "product_id")
        o = self.orders_with(anchors)
        if not with_train:
            prior = self.by_order(lines).join(o.where(F.col("eval_set") == PRIOR), "order_id")
            return prior.withColumn("is_train", F.lit(False))
        train = self.train.select("order_id", "product_id", F.lit(True).alias("is_train"))
        both = lines.withColumn("is_train", F.lit(False)).unionByName(train)
        o = o.where(F.col("eval_set").isin(PRIOR, TRAIN)).withColumn("is_train", F.col("eval_set") == TRAIN)
        return self.by_order(both, "is_train").join(o, ["order_id", "is_train"])


def recent_orders_wide(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Each user's last ``n`` prior order slots as columns, newest first.

    One row per user with a prior order: ``m``, ``order_id_n1..nn`` and
    ``days_since_prior_order_n1..nn``. A slot with no order row (below 1, or
    a hole in the numbering) has NULL id and gap.
    """
    o = prepared.orders_with(prepared.order_anchor).where(F.col("order_anchor").isNotNull())
    slot = F.col("order_anchor") - F.col("order_number") + 1
    o = o.withColumn("_slot", slot).where((F.col("_slot") >= 1) & (F.col("_slot") <= n))
    ids = [
        F.max(F.when(F.col("_slot") == k, F.col("order_id"))).alias(f"order_id_n{k}")
        for k in range(1, n + 1)
    ]
    gaps = [
        F.max(F.when(F.col("_slot") == k, F.col("days_since_prior_order"))).alias(
            f"days_since_prior_order_n{k}"
        )
        for k in range(1, n + 1)
    ]
    return o.groupBy("user_id", "order_anchor", "has_train").agg(*ids, *gaps)


def recent_order_slots(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """The order numbers of each user's last ``n`` prior orders, newest first.

    Computed from ``m`` (holes do not matter); NULL where below 1.
    """
    a = prepared.order_anchor.where(F.col("order_anchor").isNotNull())
    cols = [
        F.when(F.col("order_anchor") - (k - 1) >= 1, F.col("order_anchor") - (k - 1)).alias(f"order_number_n{k}")
        for k in range(1, n + 1)
    ]
    return a.select("user_id", *cols)


def _pair_slot_counts(prepared: PreparedHistory, n: int, with_train: bool) -> DataFrame:
    """Per pair with prior lines: line counts per slot, oldest slot, label."""
    lines = prepared.lines(prepared.order_anchor, with_train=with_train)
    age = F.col("order_anchor") - F.col("order_number") + 1
    lines = prepared.by_user(lines.select("user_id", "product_id", "is_train", age.alias("_slot")))
    slot = F.col("_slot")
    prior_line = ~F.col("is_train")
    aggs: list[Column] = [
        F.count_if((slot == k) & prior_line).alias(f"_cnt{k}") for k in range(1, n + 1)
    ]
    aggs.append(F.max(F.when(prior_line, slot)).alias("_max_slot"))
    aggs.append(F.count_if(prior_line).alias("_n_prior"))
    if with_train:
        aggs.append(F.max(F.col("is_train")).alias("_bought_in_train"))
    p = lines.groupBy("user_id", "product_id").agg(*aggs)
    return p.where(F.col("_n_prior") > 0)


def _bought(n: int) -> list[Column]:
    return [F.col(f"_cnt{k}") > 0 for k in range(1, n + 1)]


def _gap_cols(n: int) -> list[Column]:
    return [F.col(f"days_since_prior_order_n{k}") for k in range(1, n + 1)]


def _with_window(pairs: DataFrame, prepared: PreparedHistory, n: int) -> DataFrame:
    """Attach the user's window (anchor, slot ids and gaps) to each pair."""
    return pairs.join(recent_orders_wide(prepared, n), "user_id", "inner")


def attach_recent_orders(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Each history pair with its user's last ``n`` prior order ids and gaps."""
    pairs = _pair_slot_counts(prepared, n, with_train=False).select("user_id", "product_id")
    w = _with_window(pairs, prepared, n)
    return w.select(
        "user_id",
        "product_id",
        *_slot_columns("order_id_n", n),
        *_slot_columns("days_since_prior_order_n", n),
    )


def bought_flags(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """For each history pair, 1 if bought in slot ``k`` of the user's window, else 0."""
    p = _pair_slot_counts(prepared, n, with_train=False)
    flags = [(F.col(f"_cnt{k}") > 0).cast("int").alias(f"bought_n{k}") for k in range(1, n + 1)]
    return p.select("user_id", "product_id", *flags)


def _runs(prepared: PreparedHistory, n: int, with_train: bool = False) -> DataFrame:
    p = _pair_slot_counts(prepared, n, with_train=with_train)
    return _with_runs(_with_window(p, prepared, n), n)


def _with_runs(window: DataFrame, n: int) -> DataFrame:
    values = run_values(_bought(n), _gap_cols(n))
    return window.select(
        "*", *[v.alias(f"order_days_n{k}") for k, v in enumerate(values, start=1)]
    )


def _run_cols(n: int) -> list[Column]:
    return [F.col(f"order_days_n{k}") for k in range(1, n + 1)]


def purchase_gaps(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Run values ending at each bought slot below ``n`` (NULL elsewhere)."""
    r = _runs(prepared, n)
    return r.select("user_id", "product_id", *[f"order_days_n{k}" for k in range(1, n)])


def tail_gap(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """The oldest run of the window, counted whether or not slot ``n`` was bought."""
    r = _runs(prepared, n)
    return r.select("user_id", "product_id", f"order_days_n{n}")


def gap_max_feature(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Longest run of days between purchases in the window (0 if none is known)."""
    r = _runs(prepared, n)
    return r.select(
        "user_id", "product_id", gap_max(_run_cols(n)).alias(f"useritem_order_days_max_n{n}")
    )


def gap_min_feature(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Shortest run of days between purchases, with the tail rule of ``gap_min``."""
    r = _runs(prepared, n)
    return r.select(
        "user_id",
        "product_id",
        gap_min(_run_cols(n), F.col(f"days_since_prior_order_n{n}")).alias(
            f"useritem_order_days_min_n{n}"
        ),
    )


def reorder_features(
    prepared: PreparedHistory, n: int = WINDOW, labeled_only: bool = False
) -> DataFrame:
    """The labelled feature table: one row per user and previously bought product.

    ``y`` is 1 when the user's train order holds the product. The counts use
    the last ``n`` prior orders (order anchor); the ratio always divides by
    ``n``; the by-chance ratio divides by ``min(oldest slot, n)``. The two
    day features are the longest and shortest run of gaps (see
    ``basketlens.functions.gaps``). ``labeled_only`` keeps users that have a
    train order, so unlabelled users do not count as negatives.
    """
    r = _runs(prepared, n, with_train=True)
    if labeled_only:
        r = r.where(F.col("has_train"))
    return r.select(
        "user_id", "product_id", pair_key().alias("up_pair"), F.col("_bought_in_train").cast("int").alias("y"), *_feature_columns(n)
    )


def _feature_columns(n: int) -> list[Column]:
    """The window features, from slot counts, the oldest slot, gaps and runs."""
    total = sum((F.col(f"_cnt{k}") for k in range(1, n + 1)), F.lit(0).cast("long"))
    runs = _run_cols(n)
    return [
        total.alias(f"total_buy_n{n}"),
        (total / F.lit(float(n))).alias(f"total_buy_ratio_n{n}"),
        (total / F.least(F.col("_max_slot"), F.lit(n)).cast("double")).alias(
            f"order_ratio_by_chance_n{n}"
        ),
        gap_max(runs).alias(f"useritem_order_days_max_n{n}"),
        gap_min(runs, F.col(f"days_since_prior_order_n{n}")).alias(
            f"useritem_order_days_min_n{n}"
        ),
    ]


def _past_windows(prepared: PreparedHistory, n: int) -> DataFrame:
    """Each order with the window of its user's prior orders that have a lower number.

    ``order_anchor`` is the highest such number; orders without any are left out.
    """
    by_number = Window.partitionBy("user_id").orderBy("order_number")
    is_prior = F.col("eval_set") == PRIOR
    gap = F.when(is_prior, F.col("days_since_prior_order"))
    slots = F.array(*[F.max(gap).over(by_number.rangeBetween(1 - k, 1 - k)) for k in range(1, n + 1)])
    before = by_number.rangeBetween(Window.unboundedPreceding, -1)
    prior_number = F.when(is_prior, F.col("order_number"))
    o = prepared.clean_orders.withColumn("_slots", slots).select(
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        F.max(prior_number).over(before).alias("order_anchor"),
        F.max_by("_slots", prior_number).over(before).alias("_gaps"),
    )
    gaps = [F.get("_gaps", k - 1).alias(f"days_since_prior_order_n{k}") for k in range(1, n + 1)]
    return o.where(F.col("order_anchor").isNotNull()).select("*", *gaps).drop("_gaps")


def rolling_training_rows(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Labelled feature rows for every order of a user, each from what came before it.

    A target is a train order, or a prior order with a counted line. It gets one
    row per product that its user bought in a prior order with a lower number;
    ``y`` says whether the target holds the product. The features are those of
    ``reorder_features``, had the history ended just before the target.

    Each pair's purchases are gathered in one row (as long as the user has
    orders) and meet the user's targets there, so the many rows that come out
    are never shuffled.
    """
    lines = prepared.lines(prepared.order_anchor, with_train=True)
    lines = prepared.by_user(lines.select("user_id", "product_id", "order_id", "order_number", "is_train"))
    by_order = lines.groupBy("user_id", "product_id", "order_id", "order_number", "is_train").agg(F.count("*").alias("_n"))
    by_number = by_order.groupBy("user_id", "product_id", "order_number").agg(
        F.sum(F.when(~F.col("is_train"), F.col("_n"))).alias("_n"), F.collect_list("order_id").alias("_orders")
    )
    prior_number = F.when(F.col("_n").isNotNull(), F.col("order_number"))
    pairs = by_number.groupBy("user_id", "product_id").agg(
        F.min(prior_number).alias("_first"),
        F.map_from_entries(F.collect_list(F.when(F.col("_n").isNotNull(), F.struct("order_number", "_n")))).alias("_bought"),
        F.flatten(F.collect_list("_orders")).alias("_orders"),
    )
    with_lines = prepared.prior.select("order_id").distinct().withColumn("_has_line", F.lit(True))
    targets = _past_windows(prepared, n).join(with_lines, "order_id", "left")
    targets = targets.where((F.col("eval_set") == TRAIN) | ((F.col("eval_set") == PRIOR) & F.col("_has_line")))
    rows = targets.join(pairs, "user_id").where(F.col("_first") < F.col("order_number"))
    counts = [
        F.coalesce(F.try_element_at("_bought", F.col("order_anchor") - (k - 1)), F.lit(0)).alias(f"_cnt{k}")
        for k in range(1, n + 1)
    ]
    oldest = F.col("order_anchor") - F.col("_first") + 1
    window = rows.select("*", *counts, oldest.alias("_max_slot"))
    return _with_runs(window, n).select(
        "user_id",
        "order_id",
        "order_number",
        "product_id",
        F.array_contains("_orders", F.col("order_id")).cast("int").alias("y"),
        *_feature_columns(n),
    )


# ---------------------------------------------------------------------------
# Line-level and line-anchored operators


def prior_purchases(prepared: PreparedHistory) -> DataFrame:
    """Each counted prior line with its user, order number and pair key."""
    lines = prepared.lines(prepared.order_anchor)
    return lines.select(
        "order_id", "product_id", "user_id", "order_number", pair_key().alias("up_pair")
    )


def train_pairs(prepared: PreparedHistory) -> DataFrame:
    """Distinct user-product pairs of counted train lines."""
    o = prepared.clean_orders.where(F.col("eval_set") == TRAIN).select("order_id", "user_id")
    pairs = prepared.train.select("order_id", "product_id").join(o, "order_id")
    return (
        pairs.select("user_id", "product_id")
        .distinct()
        .select("user_id", "product_id", pair_key().alias("up_pair"))
    )


def candidate_pairs(prepared: PreparedHistory) -> DataFrame:
    """Every distinct pair of the whole prior history, however old."""
    lines = prepared.lines(prepared.order_anchor)
    return (
        prepared.by_user(lines.select("user_id", "product_id"))
        .distinct()
        .select("user_id", "product_id", pair_key().alias("up_pair"))
    )


def reorder_label(prepared: PreparedHistory) -> DataFrame:
    """``y`` per history pair: 1 if the pair is also among the counted train lines."""
    lines = prepared.lines(prepared.order_anchor, with_train=True)
    p = prepared.by_user(lines.select("user_id", "product_id", "is_train")).groupBy("user_id", "product_id").agg(
        F.count_if(~F.col("is_train")).alias("_n_prior"),
        F.max(F.col("is_train")).cast("int").alias("y"),
    )
    return p.where(F.col("_n_prior") > 0).select("user_id", "product_id", "y")


def recency_rank(prepared: PreparedHistory) -> DataFrame:
    """Each counted prior line with the line anchor ``M`` and its recency ``r``.

    ``r = 1 + M - order_number``; holes in the numbering are not closed.
    """
    lines = prepared.lines(prepared.anchors)
    return lines.select(
        "user_id",
        "product_id",
        "order_id",
        "order_number",
        F.col("line_anchor").alias("max_order_number"),
        (F.col("line_anchor") - F.col("order_number") + 1).alias("order_number_rev"),
    )


def user_last_order(prepared: PreparedHistory) -> DataFrame:
    """Per user with a counted prior line: the highest order number holding one."""
    lines = prepared.lines(prepared.order_anchor)
    return lines.groupBy("user_id").agg(F.max("order_number").alias("max_order_number"))


def _recency_stats(prepared: PreparedHistory, n: int) -> DataFrame:
    lines = prepared.lines(prepared.anchors)
    age = F.col("line_anchor") - F.col("order_number") + 1
    r = F.col("_r")
    return prepared.by_user(lines.select("user_id", "product_id", age.alias("_r"))).groupBy("user_id", "product_id").agg(
        F.count_if(r <= n).alias("_recent"), F.max(r).alias("_oldest")
    )


def total_buy(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Lines of the pair among the user's ``n`` latest orders with lines (repeats count)."""
    s = _recency_stats(prepared, n)
    return s.select("user_id", "product_id", F.col("_recent").alias(f"total_buy_n{n}"))


def total_buy_ratio(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """``total_buy`` divided by ``n``, also for users with fewer orders."""
    s = _recency_stats(prepared, n)
    return s.select(
        "user_id",
        "product_id",
        (F.col("_recent") / F.lit(float(n))).alias(f"total_buy_ratio_n{n}"),
    )


def first_purchase_recency(prepared: PreparedHistory) -> DataFrame:
    """Recency of the pair's earliest purchase: its number of chances to be rebought."""
    s = _recency_stats(prepared, WINDOW)
    return s.select(
        "user_id", "product_id", F.col("_oldest").cast("int").alias("max_order_number_rev")
    )


def ratio_by_chance(prepared: PreparedHistory, n: int = WINDOW) -> DataFrame:
    """Recent purchases divided by ``min(first purchase recency, n)``."""
    s = _recency_stats(prepared, n)
    return s.select(
        "user_id",
        "product_id",
        (F.col("_recent") / F.least(F.col("_oldest"), F.lit(n)).cast("double")).alias(
            f"order_ratio_by_chance_n{n}"
        ),
    )


def pair_keys(prepared: PreparedHistory) -> DataFrame:
    """Distinct pairs of prior lines whose order row exists, with the legacy key."""
    o = prepared.clean_orders.select("order_id", "user_id")
    pairs = prepared.by_order(prepared.prior.select("order_id", "product_id")).join(o, "order_id")
    return (
        prepared.by_user(pairs.select("user_id", "product_id"))
        .distinct()
        .select("user_id", "product_id", pair_key().alias("up_pair"))
    )
