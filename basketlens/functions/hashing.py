"""Seeded, partition-independent row hashing.

Sampling and splitting decide per row from a hash of the seed, the
operator's purpose and the row's key, never from ``rand()`` or row
order, so the result is the same for any partitioning, rerun or retried
task. ``h`` is the first 8 hex digits of ``md5("<seed>:<purpose>:<k1>:...")``
read as an integer in ``[0, 2**32)``; DuckDB computes the same value with
``('0x' || substr(md5(s), 1, 8))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
