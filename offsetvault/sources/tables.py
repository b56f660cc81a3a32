"""Load the log and its metadata tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Column pruning and filters reach the Parquet scan,
so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "log_records", "partition_offsets", "broker_segments", "archive_topics", "archive_segments",
    "archive_ranges", "store_objects", "group_offsets", "schema_registry", "restore_requests",
    "restored_records", "run_journal", "events", "restore_runs",
    "restored_copies", "archived_records",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).log_records`` reads that table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.folder, name)
