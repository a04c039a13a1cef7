"""Repeat-purchase analytics on Spark.

The package turns raw grocery order histories into a labelled
user-product feature table, profiles that table, and trains and
evaluates a boosted-tree model of which products a user buys again.
Every step is a DataFrame job, so it runs unchanged from a
laptop to a large cluster.

Layout:

- ``sources``   reading and writing tables (Parquet, CSV folders, stored tables)
- ``functions`` column expressions shared by several operators
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     end-to-end jobs composed from the operators
- ``streaming`` Structured Streaming versions of the ingest and feature jobs
"""

from basketlens.schemas import FEATURE_COLUMNS, MODEL_FEATURES

__version__ = "0.2.0"

__all__ = ["FEATURE_COLUMNS", "MODEL_FEATURES", "__version__"]
