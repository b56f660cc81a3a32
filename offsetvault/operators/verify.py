"""Checks that read records through the manifest: segment contents, bounds and day fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetvault.functions.records import canonical_bytes, day_number
from offsetvault.operators.archive import BK, manifest_rows, segment_records
from offsetvault.operators.digest import ordered_digest


def verify_segments(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: records held, whether count and bounds agree, and contiguity with the previous one."""
    seg = manifest_rows(segments)
    held = (segment_records(log, seg.select(*BK, "object_key", "start_offset", "end_offset"), [])
            .groupBy("object_key").agg(F.count("*").alias("rows_read"), F.min("offset").alias("_lo"),
                                       F.max("offset").alias("_hi")))
    w = Window.partitionBy(*BK).orderBy("start_offset")
    prev = F.lag("end_offset").over(w)
    base = seg.withColumn("contiguous", F.coalesce(F.col("start_offset") == prev + 1, F.lit(True)))
    j = base.join(held, "object_key", "left").withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("long"))
    return j.select("object_key", "rows_read", (F.col("rows_read") == F.col("record_count")).alias("count_ok"),
                    F.coalesce((F.col("_lo") == F.col("start_offset")) & (F.col("_hi") == F.col("end_offset")),
                               F.lit(False)).alias("bounds_ok"),
                    "contiguous")


def window_hazards(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Records lying outside the stated first/last timestamps of their segment."""
    seg = manifest_rows(segments).select(*BK, "object_key", "start_offset", "end_offset",
                                         F.col("start_timestamp").alias("segment_start_ts"),
                                         F.col("end_timestamp").alias("segment_end_ts"))
    m = segment_records(log, seg, ["ts_ms"])
    return (m.filter((F.col("ts_ms") < F.col("segment_start_ts")) | (F.col("ts_ms") > F.col("segment_end_ts")))
            .select("backup_id", "topic", "partition", "offset", "ts_ms", "segment_start_ts", "segment_end_ts"))


def inexact_segments(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Segments whose stated first/last timestamps are not their records' min and max."""
    seg = manifest_rows(segments).select(*BK, "object_key", "start_offset", "end_offset", "start_timestamp", "end_timestamp")
    m = segment_records(log, seg, ["ts_ms"])
    outside = (F.col("ts_ms") < F.col("start_timestamp")) | (F.col("ts_ms") > F.col("end_timestamp"))
    agg = m.groupBy("object_key").agg(
        F.min("ts_ms").alias("min_ts"), F.max("ts_ms").alias("max_ts"), F.count_if(outside).alias("outside"),
        F.first("start_timestamp").alias("_s"), F.first("end_timestamp").alias("_e"))
    return (agg.filter((F.col("min_ts") != F.col("_s")) | (F.col("max_ts") != F.col("_e")))
            .select("object_key", "min_ts", "max_ts", "outside", (F.col("_s") > F.col("_e")).alias("inverted")))


def archived_day_digests(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Day fingerprints of each backup: the log records its segments' offset ranges hold."""
    seg = manifest_rows(segments).select(*BK, "start_offset", "end_offset")
    m = segment_records(log, seg, ["ts_ms", "key", "value", "headers"])
    fp = (m.withColumn("day_num", day_number(F.col("ts_ms")))
          .withColumn("cbytes", canonical_bytes(F.col("partition"), F.col("offset"), F.col("ts_ms"),
                                                F.col("key"), F.col("value"), F.col("headers"))))
    d = ordered_digest(fp, ["backup_id", "topic", "partition", "day_num"], ["offset"], "cbytes", "ts_ms", "offset",
                       dedup_col="offset")
    return d.select(*BK, F.date_from_unix_date("day_num").alias("day"), "count", "min_ts", "max_ts",
                    "first_offset", "last_offset", "sha256")


FIELDS = ["count", "min_ts", "max_ts", "first_offset", "last_offset", "sha256"]


def reconcile_archive(baseline: DataFrame, archived: DataFrame, segments: DataFrame) -> DataFrame:
    """Status per backup partition day: match, partial_ok, unknown_day, missing or mismatch.

    Days the backup covers from their first offset on must equal the baseline in every field;
    a day that starts before the backup's first offset must not hold more records than the source.
    """
    seg = manifest_rows(segments)
    start = seg.groupBy(*BK).agg(F.min("start_offset").alias("from_offset"))
    base = baseline.join(start, ["topic", "partition"]).select(
        *BK, "day", "from_offset", *[F.col(c).alias(f"b_{c}") for c in FIELDS])
    arch = archived.select(*BK, "day", *[F.col(c).alias(f"a_{c}") for c in FIELDS], F.lit(True).alias("_a"))
    j = base.withColumn("_b", F.lit(True)).join(arch, BK + ["day"], "full_outer")
    same = F.lit(True)
    for c in FIELDS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    status = (F.when(F.col("_b").isNull(), "unknown_day")
              .when((F.col("b_first_offset") >= F.col("from_offset")) & F.col("_a").isNotNull() & same, "match")
              .when(F.col("_a").isNull(), "missing")
              .when((F.col("b_first_offset") < F.col("from_offset")) & (F.col("a_count") <= F.col("b_count")), "partial_ok")
              .otherwise("mismatch"))
    return j.select(*BK, "day", status.alias("status"))
