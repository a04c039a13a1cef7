"""Row-by-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

from basketlens.oracles import duckdb_connection, reference_sql


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(folder, name, tables=None):
    con = duckdb_connection(folder, tables)
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(reference_sql(name)).fetchall())


def assert_same(df, folder, name, tables=None):
    got = spark_rows(df)
    want = duckdb_rows(folder, name, tables)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
