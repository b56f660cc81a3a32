"""The continuous archive job, drained and restarted, then fingerprinted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offsetvault.operators.fingerprint import day_digests
from offsetvault.session import fresh_dir
from offsetvault.streaming.archiver import archived_records, log_stream, run_incremental_archive


def incremental_archive(spark: SparkSession, folder: str, out_dir: str | None = None,
                        segment_max_bytes: int = 6000, restarts: int = 1) -> DataFrame:
    """Archive the log as a stream, restart it ``restarts`` times (a restart must add nothing),
    and return the archive's day fingerprints."""
    out = out_dir or fresh_dir(spark, "incremental")
    for _ in range(1 + restarts):
        run_incremental_archive(spark, log_stream(spark, folder), f"{out}/archive", f"{out}/checkpoint",
                                segment_max_bytes)
    return day_digests(archived_records(spark, f"{out}/archive")).select(
        "topic", "partition", "day", "count", "first_offset", "last_offset", "sha256")
