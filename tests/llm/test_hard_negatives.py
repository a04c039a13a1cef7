"""Hard negatives against a comparison of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives


def plain_negatives(rows, anchors, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor in sorted({r[0] for r in usable if anchors(r[0])}):
        _, own, vector = min((r for r in usable if r[0] == anchor), key=lambda r: r[1:])
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
        near = [(-s, i) for s, i, label in scored if label == own][:positives]
        for nth, (score, positive) in enumerate(near):
            hard = [(i, -s) for s, i, label in scored if label != own and 80 * score <= -100 * s <= 100 * score]
            found += [(anchor, positive, k + 1, i, score, s, nth + 1) for k, (i, s) in enumerate(hard[:negatives])]
    return found


@pytest.mark.parametrize("block, partitions", [(4096, 1), (15, 3)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, block, partitions):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng, rows = random.Random(5), []
    for i in range(400):
        center = i % 3
        rows.append((i, [rng.choice([0.0, 0.25, rng.random()]) + (0.5 if j % 3 == center else -0.25) for j in range(20)], rng.choice([center, center, 7])))
    rows += [rows[30], rows[31], rows[31], (40, [0.5] * 20, 0)]  # repeated rows, and an id with two vectors
    rows += [(500, None, 1), (510, [None] * 20, 1), (520, [float("inf")] * 20, 1), (530, [0.5] * 20, None), (None, [0.5] * 20, 1), (540, [], 1), (550, [0.5] * 3, 1), (560, [-0.5] * 20, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(partitions)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    want = plain_negatives(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 150


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [0.5], 0)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") > 5).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
