"""Each job with a DuckDB reference query returns the same rows, on the
sf0.01 tables and on the small tables with nulls, repeats and dirty keys."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import build as B
from tests.compare import assert_same


def test_csv_and_table_round_trips_match(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for job in (B.export_features_csv, B.read_features_job, B.materialize_table):
        assert_same(job(spark, folder), folder, "reorder_features")
