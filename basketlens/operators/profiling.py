"""Profiling of the feature table: missing values, counts, correlations,
shares, histograms, label rates, scaling and a principal-component view.

Each chart an analyst would draw becomes the table behind it,
computed with aggregates that combine map-side. Only one-row summaries
(ranges, means, a 4 x 4 covariance) are joined back or read on the
driver; row-level data never leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.schemas import MODEL_FEATURES, VALUE_COLUMNS
from basketlens.sources.sinks import stored


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the columns of a one-row summary to every row (broadcast)."""
    return df.join(F.broadcast(summary), how="inner", on=F.lit(True))


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _unpivot_one_row(row_df: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(n).alias(key), F.col(f"`{n}`").alias(value)) for n in names]
    )
    return row_df.select(F.inline(pairs))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_null)``: NULL or NaN values per column, in column order."""
    names = df.columns
    row = df.agg(*[F.count_if(_is_missing(df, n)).alias(n) for n in names])
    return _unpivot_one_row(row, names, "column_name", "n_null")


def row_counts(orders: DataFrame) -> DataFrame:
    """``(split_name, n)``: distinct orders overall ('all') and per evaluation set.

    ``orders`` are the delivered rows (copies share an order id). Evaluation
    sets are compared trimmed and lower-cased. Orders are de-duplicated on
    (eval_set, order_id) with a map-side combine, then one rollup gives the
    per-set counts and the total.
    """
    from basketlens.operators.cleaning import normalized_eval_set

    distinct = orders.select(normalized_eval_set().alias("eval_set"), "order_id").distinct()
    r = distinct.rollup("eval_set").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("eval_set").alias("_g")
    )
    return r.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("eval_set")).alias("split_name"),
        "n",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair, diagonal included.

    Pearson's r over rows where both values are present; NULL with fewer
    than two such rows or when either column is constant over them.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n_{tag}"),
                F.regr_sxy(y, x).alias(f"sxy_{tag}"),
                F.regr_sxx(y, x).alias(f"sxx_{tag}"),
                F.regr_syy(y, x).alias(f"syy_{tag}"),
            ]
            pairs.append((a, b, tag))
    row = df.agg(*aggs)
    entries = []
    for a, b, tag in pairs:
        r = F.when(
            (F.col(f"n_{tag}") >= 2) & (F.col(f"sxx_{tag}") > 0) & (F.col(f"syy_{tag}") > 0),
            F.col(f"sxy_{tag}") / F.sqrt(F.col(f"sxx_{tag}") * F.col(f"syy_{tag}")),
        )
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(
                F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"))
            )
    return row.select(F.inline(F.array(*entries)))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """``(value, n, share)`` per distinct non-NULL value, largest share first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (
        with_summary(counts, total)
        .select(col, "n", (F.col("n") / F.col("_total")).alias("share"))
        .orderBy(F.col("n").desc(), F.col(col))
    )


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` with values as doubles, NULLs dropped."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-NULL values per column.

    Values are unpivoted and de-duplicated by (column, value) with a
    map-side combine, rather than one ``count(DISTINCT)`` per column
    (which would copy every row once per column).
    """
    long = _long_values(df, cols)
    return (
        long.select("column_name", "value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS, bits: int = 14
) -> DataFrame:
    """``(column_name, approx_n_distinct)`` by HyperLogLog sketches in one pass.

    A sketch of 2**``bits`` registers lists small sets in full, so their
    counts are exact; large ones have an error below 1%.
    """
    sketch = lambda c: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c).cast("double"))), bits)
    row = df.agg(*[F.coalesce(F.hll_sketch_estimate(sketch(c)), F.lit(0)).alias(c) for c in cols])
    return _unpivot_one_row(row, cols, "column_name", "approx_n_distinct")


def _bin_of(x: Column, lo: Column, w: Column, bins: int) -> Column:
    return F.least(F.floor((x - lo) / w), F.lit(bins - 1)).cast("int")


def _ranges(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    x = F.col(col).cast("double")
    g = df.where(F.col(col).isNotNull())
    agg = [F.min(x).alias("_mn"), F.max(x).alias("_mx"), F.count(x).alias("_cnt")]
    r = g.groupBy(*by).agg(*agg) if by else g.agg(*agg)
    r = r.where(F.col("_cnt") > 0)
    same = F.col("_mn") == F.col("_mx")
    return r.select(
        *by,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
        "_cnt",
    )


def _histogram(df: DataFrame, col: str, bins: int, by: Sequence[str]) -> DataFrame:
    ranges = _ranges(df, col, by).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    x = F.col(col).cast("double")
    vals = df.where(F.col(col).isNotNull()).select(*by, x.alias("_x"))
    if by:
        binned = vals.join(F.broadcast(ranges), list(by), "inner")
    else:
        binned = with_summary(vals, ranges)
    counts = binned.groupBy(*by, _bin_of(F.col("_x"), F.col("_lo"), F.col("_w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = ranges.select(
        *by, "_lo", "_w", "_cnt", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "_cnt",
        "_w",
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram ``(bin, bin_lo, bin_hi, n)`` over ``[min, max]``.

    ``bin = min(floor((x - lo) / w), bins - 1)`` so the maximum lands in the
    last bin; a constant column uses ``[x - 0.5, x + 0.5]``; NULLs are
    skipped and empty bins get ``n = 0``.
    """
    return _histogram(df, col, bins, []).drop("_cnt", "_w")


def density_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """The histogram plus ``density = n / (count * width)``, which integrates to one."""
    h = _histogram(df, col, bins, [])
    return h.select(
        "bin", "bin_lo", "bin_hi", "n", (F.col("n") / (F.col("_cnt") * F.col("_w"))).alias("density")
    )


def class_histogram(df: DataFrame, col: str, label: str = "y", bins: int = 50) -> DataFrame:
    """Histogram of ``col`` per label class, each class over its own range."""
    return _histogram(df, col, bins, [label]).drop("_cnt", "_w")


def label_rate_by_value(df: DataFrame, col: str, label: str = "y") -> DataFrame:
    """``(value, n_0, n_1, rate_0, rate_1)`` per distinct non-NULL value of ``col``."""
    g = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
    return _rates(g, label)


def _rates(grouped, label: str) -> DataFrame:
    counts = grouped.agg(
        F.count_if(F.col(label) == 0).alias("n_0"), F.count_if(F.col(label) == 1).alias("n_1")
    )
    total = F.col("n_0") + F.col("n_1")
    return counts.select(
        "*",
        F.coalesce(F.try_divide(F.col("n_0").cast("double"), total), F.lit(0.0)).alias("rate_0"),
        F.coalesce(F.try_divide(F.col("n_1").cast("double"), total), F.lit(0.0)).alias("rate_1"),
    )


def feature_label_rates(
    df: DataFrame, cols: Sequence[str] = MODEL_FEATURES, label: str = "y"
) -> DataFrame:
    """``label_rate_by_value`` for several features at once, values as doubles."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    long = df.select(label, F.inline(pairs)).where(F.col("value").isNotNull())
    return _rates(long.groupBy("feature", "value"), label)


def log1p_features(
    df: DataFrame,
    cols: Sequence[str] = ("useritem_order_days_max_n5", "useritem_order_days_min_n5"),
) -> DataFrame:
    """Add ``<col>_log1p`` = ln(1 + value) for each column (NULL stays NULL)."""
    return df.withColumns({f"{c}_log1p": F.log1p(F.col(c)) for c in cols})


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_mean_{c}"), F.stddev_pop(x).alias(f"_sd_{c}")]
    return df.agg(*aggs)


def _zscore(c: str) -> Column:
    sd = F.col(f"_sd_{c}")
    z = (F.col(c).cast("double") - F.col(f"_mean_{c}")) / sd
    return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(z)


def standardize(
    df: DataFrame, cols: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = ("user_id", "product_id")
) -> DataFrame:
    """Z-scores ``z_<col>`` with the population deviation (0 for a constant column)."""
    joined = with_summary(df, _moments(df, cols))
    return joined.select(*keys, *[_zscore(c).alias(f"z_{c}") for c in cols])


PCA_INPUTS = (
    "total_buy_n5",
    "order_ratio_by_chance_n5",
    "useritem_order_days_max_n5_log1p",
    "useritem_order_days_min_n5_log1p",
)


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 2) -> np.ndarray:
    """The ``k`` leading eigenvectors (columns) of the covariance of ``cols``.

    One aggregate pass computes the means and the co-moments (``d x d``
    numbers); the eigen-decomposition of that small matrix runs on the
    driver. Each vector is signed so its largest-magnitude loading is positive.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(F.col(cols[i]), F.col(cols[j])).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    if row["n"]:
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order]
    for c in range(comps.shape[1]):
        lead = np.argmax(np.abs(comps[:, c]))
        if comps[lead, c] < 0:
            comps[:, c] = -comps[:, c]
    return comps


def pca_projection(
    df: DataFrame, keys: Sequence[str] = ("user_id", "product_id"), k: int = 2
) -> DataFrame:
    """``(keys, pc_1 .. pc_k)``: standardised model features projected on their
    leading principal components.

    Inputs: total, by-chance ratio and ln(1 + x) of both day features; rows
    with a NULL input are left out. The projection is a plain linear
    expression per row (no UDF); only the 4 x 4 covariance reaches the driver.
    Means, covariance and projection each need all rows, so the inputs are stored
    first: ``df`` is computed once.
    """
    logged = log1p_features(df)
    complete = logged.where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in PCA_INPUTS]) == 0
    )
    z = standardize(stored(complete.select(*keys, *PCA_INPUTS), "pca-inputs"), PCA_INPUTS, keys)
    zcols = [f"z_{c}" for c in PCA_INPUTS]
    comps = principal_components(z, zcols, k)
    projections = []
    for c in range(comps.shape[1]):
        expr = None
        for i, name in enumerate(zcols):
            term = F.col(name) * F.lit(float(comps[i, c]))
            expr = term if expr is None else expr + term
        projections.append(expr.alias(f"pc_{c + 1}"))
    return z.select(*keys, *projections)


def hexbin_counts(
    df: DataFrame, x: str, y: str, by: str = "y", gridsize: int = 50
) -> DataFrame:
    """Hexagonal 2-D counts ``(by, cx, cy, n)`` of ``(x, y)`` per class.

    ``nx = gridsize``, ``ny = floor(gridsize / sqrt(3))``. Each class is
    scaled to ``u`` in ``[0, nx]`` and ``v`` in ``[0, ny]`` over its own
    range (``min - 0.5, max + 0.5`` when constant). A point goes to the
    rectangular-lattice centre ``(round u, round v)`` if it is strictly
    closer in hexagonal metric ``du^2 + 3 dv^2`` than the offset centre
    ``(floor u + 0.5, floor v + 0.5)``, else to the offset one.
    """
    nx = float(gridsize)
    ny = float(math.floor(gridsize / math.sqrt(3)))
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(by).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    r = kept.groupBy(by).agg(
        F.min(xs).alias("_x0"), F.max(xs).alias("_x1"), F.min(ys).alias("_y0"), F.max(ys).alias("_y1")
    )

    def lo(a, b):
        return F.when(F.col(a) == F.col(b), F.col(a) - 0.5).otherwise(F.col(a))

    def hi(a, b):
        return F.when(F.col(a) == F.col(b), F.col(b) + 0.5).otherwise(F.col(b))

    r = r.select(by, lo("_x0", "_x1").alias("_xl"), hi("_x0", "_x1").alias("_xh"),
                 lo("_y0", "_y1").alias("_yl"), hi("_y0", "_y1").alias("_yh"))
    j = kept.select(by, xs.alias("_x"), ys.alias("_y")).join(F.broadcast(r), by, "inner")
    u = (F.col("_x") - F.col("_xl")) * F.lit(nx) / (F.col("_xh") - F.col("_xl"))
    v = (F.col("_y") - F.col("_yl")) * F.lit(ny) / (F.col("_yh") - F.col("_yl"))
    j = j.select(by, u.alias("_u"), v.alias("_v"))
    au, av = F.round(F.col("_u"), 0), F.round(F.col("_v"), 0)
    bu, bv = F.floor(F.col("_u")) + 0.5, F.floor(F.col("_v")) + 0.5
    da = (F.col("_u") - au) ** 2 + 3.0 * (F.col("_v") - av) ** 2
    db = (F.col("_u") - bu) ** 2 + 3.0 * (F.col("_v") - bv) ** 2
    take_a = da < db
    cells = j.select(
        by,
        F.when(take_a, au).otherwise(bu).cast("double").alias("cx"),
        F.when(take_a, av).otherwise(bv).cast("double").alias("cy"),
    )
    return cells.groupBy(by, "cx", "cy").agg(F.count(F.lit(1)).alias("n"))
