"""offsetvault: archive, restore, reconcile and plan retention for offset-ordered record logs on Spark.

Every operator is a function from DataFrames to DataFrames. The ``plans`` package wires the
operators to tables stored as Parquet files in one folder; the ``streaming`` package holds the
continuous archiver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
