"""Plan shape: no Python UDFs, no cartesian products, pruned scans."""

import os

from basketlens.operators.history import PreparedHistory, reorder_features
from basketlens.sources.tables import read_history


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shape(spark, data_dir):
    df = reorder_features(PreparedHistory.of(read_history(spark, os.path.join(data_dir, "sf0.001"))))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "add_to_cart_order" not in plan and "order_dow" not in plan
    assert "SortAggregate" not in plan
