"""Archive jobs: a full archive up to the starting high watermark, or one from an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import archiving as AW
from offsetvault.operators import compaction as CP
from offsetvault.operators import objects as OB
from offsetvault.operators.profile import offsets_for_time
from offsetvault.operators.readings import TP, in_range, reading
from offsetvault.plans.profile import SINCE_MS
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

SEGMENT_MAX_BYTES = 6000
ARCHIVE_SETTINGS = {"retention.ms": "-1"}


def _write(spark: SparkSession, t: Tables, scope: DataFrame, out: str, backup_id: str, segment_max_bytes: int) -> DataFrame:
    offsets = reading(t.partition_offsets, "earliest")
    topics = AW.captured_topics(t.archive_topics, offsets, backup_id, ARCHIVE_SETTINGS)
    groups = (t.group_offsets.filter(F.col("source") == "snapshot").dropDuplicates()
              .select("group_id", "topic", "partition", "committed", "observed_at"))
    return AW.write_archive(spark, scope, f"{out}/{backup_id}", backup_id, segment_max_bytes, topics, groups)


def archive_backup(spark: SparkSession, folder: str, out_dir: str | None = None, backup_id: str = "backup-full",
                   segment_max_bytes: int = SEGMENT_MAX_BYTES) -> DataFrame:
    """Archive every topic's readable range of the earliest reading; returns the segment rows."""
    t = Tables(spark, folder)
    offsets = reading(t.partition_offsets, "earliest")
    scope = in_range(t.log_records, offsets)
    out = out_dir or fresh_dir(spark, "archive")
    return _write(spark, t, scope, out, backup_id, segment_max_bytes).select(*AW.SEGMENT_COLUMNS)


def archive_since(spark: SparkSession, folder: str, instant: int = SINCE_MS, out_dir: str | None = None,
                  backup_id: str = "backup-since", segment_max_bytes: int = SEGMENT_MAX_BYTES) -> DataFrame:
    """Archive each partition from its first offset at or after ``instant`` to the high watermark,
    late records included; also writes the start offsets used."""
    t = Tables(spark, folder)
    offsets = reading(t.partition_offsets, "earliest")
    starts = offsets_for_time(t.log_records, offsets, instant).filter(F.col("offset").isNotNull())
    out = out_dir or fresh_dir(spark, "archive")
    starts.write.parquet(f"{out}/{backup_id}-from-offsets")
    starts = spark.read.parquet(f"{out}/{backup_id}-from-offsets")
    scope = (in_range(t.log_records, offsets)
             .join(F.broadcast(starts.select(*TP, F.col("offset").alias("_from"))), TP)
             .filter(F.col("offset") >= F.col("_from")).drop("_from"))
    return _write(spark, t, scope, out, backup_id, segment_max_bytes).select(*AW.SEGMENT_COLUMNS)


def _segments_sql(since: bool) -> str:
    from offsetvault.plans.profile import EARLIEST_OFFSETS, RECORD_SIZE_SQL

    start = (f'''JOIN (SELECT l.topic, l."partition", min(l."offset") AS f FROM (SELECT DISTINCT * FROM log_records) l
      JOIN ({EARLIEST_OFFSETS}) r2 USING (topic, "partition")
      WHERE l."offset" >= r2.log_start AND l."offset" < r2.high_watermark AND l.ts_ms >= {SINCE_MS} GROUP BY ALL) f
      USING (topic, "partition") WHERE "offset" >= f.f''' if since else "")
    return f'''
WITH r AS ({EARLIEST_OFFSETS}),
s AS (SELECT l.*, {RECORD_SIZE_SQL} AS size FROM (SELECT DISTINCT * FROM log_records) l JOIN r USING (topic, "partition")
  WHERE l."offset" >= r.log_start AND l."offset" < r.high_watermark),
s2 AS (SELECT * FROM s {start}),
b AS (SELECT *, floor(coalesce(sum(size) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / {SEGMENT_MAX_BYTES}) AS run FROM s2)
SELECT topic, "partition", min("offset") AS start_offset, max("offset") AS end_offset, count(*) AS record_count,
  arg_min(ts_ms, "offset") AS start_timestamp, arg_max(ts_ms, "offset") AS end_timestamp, min(ts_ms) AS min_ts, max(ts_ms) AS max_ts
FROM b GROUP BY topic, "partition", run'''


ROLLED_SEGMENTS_SQL = _segments_sql(False)
ROLLED_SEGMENTS_SINCE_SQL = _segments_sql(True)


def verify_archive_content(spark: SparkSession, folder: str, out_dir: str | None = None,
                           segment_max_bytes: int = SEGMENT_MAX_BYTES) -> DataFrame:
    """Archive the log, then check every segment against the rows read back from its object."""
    out = out_dir or fresh_dir(spark, "archive")
    archive_backup(spark, folder, out_dir=out, backup_id="backup-full", segment_max_bytes=segment_max_bytes)
    return AW.verify_archive_content(spark, f"{out}/backup-full")


def replicate_archive(spark: SparkSession, folder: str, out_dir: str | None = None,
                      segment_max_bytes: int = SEGMENT_MAX_BYTES) -> DataFrame:
    """Archive the log, copy the archive to a replica twice (the second copy finds nothing to
    copy), and check the replica's content against its manifest."""
    out = out_dir or fresh_dir(spark, "archive")
    archive_backup(spark, folder, out_dir=out, backup_id="backup-full", segment_max_bytes=segment_max_bytes)
    AW.replicate_archive(spark, f"{out}/backup-full", f"{out}/replica/backup-full")
    return AW.replicate_archive(spark, f"{out}/backup-full", f"{out}/replica/backup-full")


def compact_archive(spark: SparkSession, folder: str, target_bytes: int = 60_000, out_dir: str | None = None) -> DataFrame:
    """Store every archive's segments as objects, then merge adjoining ones up to about ``target_bytes`` of record bytes."""
    t = Tables(spark, folder)
    out = out_dir or fresh_dir(spark, "compaction")
    OB.store_segments(spark, t.log_records, t.archive_segments, f"{out}/archive")
    return CP.compact(spark, f"{out}/archive", t.archive_segments, target_bytes)


MERGED_OBJECTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM archive_segments),
r AS (SELECT *, start_offset IS DISTINCT FROM lag(end_offset) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset) + 1 AS fresh FROM s),
n AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset) AS run FROM r),
o AS (SELECT *, coalesce(sum(uncompressed_size) OVER (PARTITION BY backup_id, topic, "partition", run ORDER BY start_offset
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 60000 AS part FROM n),
g AS (SELECT backup_id, topic, "partition", min(start_offset) AS start_offset, max(end_offset) AS end_offset, count(*) AS merged FROM o
  GROUP BY backup_id, topic, "partition", run, part)
SELECT g.*, count(l.ts_ms) AS record_count, min(l.ts_ms) AS min_ts, max(l.ts_ms) AS max_ts
FROM g LEFT JOIN (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records) l
  ON l.topic = g.topic AND l."partition" = g."partition" AND l."offset" BETWEEN g.start_offset AND g.end_offset GROUP BY ALL"""
