"""Checks of records read back out of an archive's stored objects.

Hashes of objects show that bytes stayed as written. These checks show that what was written is the log: every segment
holds its records, each record names its source, and every day equals the source's day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetvault.functions.records import canonical_bytes, day_number, provenance_columns, record_size
from offsetvault.operators.archive import BK, manifest_rows
from offsetvault.operators.digest import ordered_digest
from offsetvault.operators.fingerprint import BUCKET_COLUMNS
from offsetvault.operators.readings import TP

GATES = ("segments", "headers", "content", "groups")


def objects_read(records: DataFrame) -> DataFrame:
    """Per stored object: rows, lowest and highest offset, rows that don't name their source offset and time, largest record.

    A record that an object holds twice counts twice.
    """
    source = provenance_columns(F.col("headers"))
    named = F.coalesce((source["source_offset"] == F.col("offset")) & (source["source_ts"] == F.col("ts_ms")), F.lit(False))
    return records.groupBy(*BK, "object_key").agg(
        F.count("*").alias("rows_read"), F.min("offset").alias("lowest"), F.max("offset").alias("highest"),
        F.count_if(~named).alias("unnamed"), F.max(record_size(F.col("key"), F.col("value"), F.col("headers"))).alias("largest_record"))


def outside_stated_times(records: DataFrame, segments: DataFrame) -> DataFrame:
    """Records read back whose time lies outside their segment's stated first and last time."""
    stated = manifest_rows(segments).select("object_key", "start_timestamp", "end_timestamp")
    return (records.select(*BK, "object_key", "offset", "ts_ms").join(stated, "object_key")
            .filter(~F.col("ts_ms").between(F.col("start_timestamp"), F.col("end_timestamp"))))


def read_back_days(records: DataFrame, copies_once: bool = True) -> DataFrame:
    """Day fingerprints of the records read back, one set for each backup. Unless ``copies_once``, a record stored twice
    is hashed twice, so that its day differs from the source's."""
    own = canonical_bytes(F.col("partition"), F.col("offset"), F.col("ts_ms"), F.col("key"), F.col("value"), F.col("headers"))
    rows = records.select(*BK, "offset", "ts_ms", day_number(F.col("ts_ms")).alias("day_num"), own.alias("cbytes"))
    days = ordered_digest(rows, [*BK, "day_num"], ["offset"], "cbytes", "ts_ms", "offset", dedup_col="offset" if copies_once else None)
    return days.withColumn("day", F.date_from_unix_date("day_num")).drop("day_num")


def differing_days(partitions: DataFrame, source: DataFrame, stored: DataFrame) -> DataFrame:
    """Days of each backup partition whose fingerprint differs between source and archive, or that one side lacks."""
    fields = BUCKET_COLUMNS[3:]
    want = partitions.join(source, TP).select(*BK, "day", F.struct(*fields).alias("source"))
    have = stored.join(partitions, BK, "left_semi").select(*BK, "day", F.struct(*fields).alias("stored"))
    return want.join(have, [*BK, "day"], "full_outer").filter(~F.col("source").eqNullSafe(F.col("stored")))


def content_gates(segments: DataFrame, objects: DataFrame, days: DataFrame, moved_groups: DataFrame) -> DataFrame:
    """Failures of each backup partition and gate; 0 passes.

    ``objects`` is from ``objects_read``, ``days`` from ``differing_days``; ``moved_groups`` has a row for each group's
    position (group_id, topic, partition) that differs between the snapshot and the live reading.
    """
    seg = manifest_rows(segments)
    whole = ((F.col("rows_read") == F.col("record_count")) & (F.col("lowest") == F.col("start_offset"))
             & (F.col("highest") == F.col("end_offset")))
    partitions = seg.select(*BK).distinct()
    counts = [
        seg.join(objects.drop(*BK), "object_key", "left").groupBy(*BK).agg(F.count_if(~F.coalesce(whole, F.lit(False))).alias("segments")),
        objects.groupBy(*BK).agg(F.sum("unnamed").alias("headers")),
        days.groupBy(*BK).agg(F.count("*").alias("content")),
        partitions.join(moved_groups.groupBy(*TP).agg(F.countDistinct("group_id").alias("groups")), TP).select(*BK, "groups"),
    ]
    wide = reduce(lambda left, right: left.join(right, BK, "left"), counts, partitions)
    return wide.na.fill(0).unpivot(BK, list(GATES), "gate", "failures")
