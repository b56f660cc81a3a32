"""Naming the records in which a restored topic differs from its source.

Both sides are reduced to offsets and a hash of each record's content before anything is shuffled, and they meet by source
offset, so no task depends on a topic's, partition's or key's share of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offsetvault.functions.records import canonical_bytes, provenance_columns
from offsetvault.operators import bins
from offsetvault.operators.archive import manifest_rows

PLACE = ["target_topic", "partition", "source_offset"]
COLUMNS = ["target_topic", "partition", "problem", "source_offset", "offset"]


def _content(offset: Column) -> Column:
    """Hash of time, key, value and the headers that the source had; null and empty differ."""
    return F.unhex(F.sha2(canonical_bytes(F.col("partition"), offset, F.col("ts_ms"), F.col("key"), F.col("value"), F.col("headers")), 256))


def expected_records(runs: DataFrame, log: DataFrame) -> DataFrame:
    """The source records that each run must have restored, once each. ``runs``: target_topic, source_topic, window_start and
    window_end (inclusive; a null end is open)."""
    windows = runs.select("target_topic", F.col("source_topic").alias("topic"), F.coalesce("window_start", F.lit(-(1 << 63))).alias("_from"),
                          F.coalesce("window_end", F.lit((1 << 63) - 1)).alias("_to"))
    near = bins.in_hull(log, windows, ["topic"], "ts_ms", "_from", "_to")
    return (near.join(windows, "topic").filter(F.col("ts_ms").between(F.col("_from"), F.col("_to")))
            .select("target_topic", "partition", F.col("offset").alias("source_offset"), _content(F.col("offset")).alias("expected"))
            .dropDuplicates(PLACE))


def restored_rows(runs: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows of the runs' target topics by the source offset in their headers."""
    rows = (copies.withColumnRenamed("topic", "target_topic").join(runs.select("target_topic"), "target_topic", "left_semi")
            .withColumn("source_offset", provenance_columns(F.col("headers"))["source_offset"]))
    return rows.select(*PLACE, "offset", _content(F.col("source_offset")).alias("content"))


def compared_rows(expected: DataFrame, restored: DataFrame) -> DataFrame:
    """Each restored row with three flags: unexpected, repeated (an earlier row has its source offset) and altered."""
    first = restored.groupBy(*PLACE).agg(F.min("offset").alias("_first"))
    unexpected = F.col("expected").isNull()
    return (restored.join(expected.join(first, PLACE), PLACE, "left")
            .select(*PLACE, "offset", unexpected.alias("unexpected"), (~unexpected & (F.col("offset") > F.col("_first"))).alias("repeated"),
                    (~unexpected & (F.col("content") != F.col("expected"))).alias("altered")))


def row_problems(compared: DataFrame) -> DataFrame:
    """A row for each problem of a restored row; 'moved' rows follow one with a higher source offset."""
    known = (compared.filter(~F.col("unexpected")).withColumn("_bin", bins.offset_bin(F.col("offset"), bins.DEFAULT_WIDTH))
             .repartition("target_topic", "partition", "_bin"))
    ordered = bins.with_order_carries(known, ts="source_offset", keys=("target_topic", "partition"))
    moved = F.coalesce(F.col("running_max") > F.col("source_offset"), F.lit(False))
    found = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in (
        ("repeated", F.col("repeated")), ("moved", moved), ("altered", F.col("altered")))]))
    strangers = compared.filter("unexpected").withColumn("problem", F.lit("unexpected"))
    return ordered.withColumn("problem", F.explode(found)).select(*COLUMNS).unionByName(strangers.select(*COLUMNS))


def absent_records(expected: DataFrame, restored: DataFrame, runs: DataFrame, segments: DataFrame) -> DataFrame:
    """Expected records without a restored row: 'skipped' where the stated times of every segment that holds the record lie
    outside the run's window, so that the restore never read it, else 'missing'."""
    absent = expected.select(*PLACE).join(restored.select(*PLACE), PLACE, "left_anti")
    outside = (F.col("end_timestamp") < F.col("window_start")) | (F.col("start_timestamp") > F.col("window_end"))
    named = runs.select("target_topic", "backup_id", F.col("source_topic").alias("topic"), "window_start", "window_end")
    held = (manifest_rows(segments).join(named, ["backup_id", "topic"])
            .select(F.col("target_topic").alias("topic"), "partition", "start_offset", "end_offset", F.coalesce(outside, F.lit(False)).alias("outside")))
    rows = absent.select(F.col("target_topic").alias("topic"), "partition", F.col("source_offset").alias("offset"))
    unread = (bins.members(rows, held, "start_offset", "end_offset")
              .groupBy(F.col("topic").alias("target_topic"), "partition", F.col("offset").alias("source_offset")).agg(F.bool_and("outside").alias("unread")))
    return absent.join(unread, PLACE, "left").select(
        "target_topic", "partition", F.when(F.col("unread"), "skipped").otherwise("missing").alias("problem"), "source_offset",
        F.lit(None).cast("long").alias("offset"))
