"""Histories of many lines are shuffled in a fixed number of parts, with the same results."""

from dataclasses import replace

import pytest

from basketlens.operators import history
from basketlens.sources import tables
from tests.test_purchases import small


@pytest.mark.parametrize("job", [history.pair_keys, history.reorder_features])
def test_parts_are_not_merged(spark, job):
    assert job(replace(small(spark), partitions=19)).rdd.getNumPartitions() == 19


def test_parts_grow_with_the_lines(spark, monkeypatch):
    lines = spark.range(1000)
    assert tables.line_partitions(lines) is None
    monkeypatch.setattr(tables, "LINES_PER_TASK", 30)
    assert tables.line_partitions(lines) == 34
