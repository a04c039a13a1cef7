"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of an edge can reach.

    ``edges`` has two columns of one orderable type. Alternates two steps
    until nothing changes: every node sends its larger neighbours to its
    smallest one (large star), then its smaller neighbours (small star). Both
    keep components whole and never add edges; a few rounds do, as paths
    shorten by half or more. Each round is stored.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        pairs = both.join(stored(least, "least"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(pairs.where("u != v").distinct(), "edges")
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        lower = pairs.join(stored(least, "least"), "u")
        pairs = lower.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lower.select("u", F.col("m").alias("v")))
        pairs = stored(pairs.where("u != v").distinct(), "edges")
