"""What a log holds: framing, breaks, lateness, segment membership and key placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetvault.functions.murmur2 import key_partition
from offsetvault.functions.records import provenance_columns, record_size, schema_id
from offsetvault.operators import bins
from offsetvault.operators.readings import TP, distinct_log, in_range, reading


def wire_frames(log: DataFrame) -> DataFrame:
    """Schema ID of each record's value framing, or a bad-magic flag."""
    d = distinct_log(log.withColumn("schema_id", schema_id(F.col("value"))), ["schema_id"])
    return d.select("topic", "partition", "offset", "schema_id", F.col("schema_id").isNull().alias("bad_magic"))


def schema_usage(log: DataFrame) -> DataFrame:
    """Records per topic and framed schema ID; bad magic counts under a null ID."""
    return wire_frames(log).groupBy("topic", "schema_id").agg(F.count("*").alias("records"))


def late_flags(log: DataFrame, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Narrow de-duplicated records with ``running_max`` (max ts of all earlier offsets) and ``prev``."""
    return bins.with_order_carries(bins.binned(log, width, ["ts_ms"]))


def late_records(log: DataFrame, as_of: int, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Records below the running maximum of earlier ones ('late') or stamped after ``as_of`` ('future')."""
    f = late_flags(log, width)
    late = (f.filter(F.col("ts_ms") < F.col("running_max"))
            .select(F.lit("late").alias("kind"), *TP, "offset", "ts_ms",
                    (F.col("running_max") - F.col("ts_ms")).alias("lateness")))
    future = (f.filter(F.col("ts_ms") > F.lit(as_of))
              .select(F.lit("future").alias("kind"), *TP, "offset", "ts_ms",
                      F.lit(None).cast("long").alias("lateness")))
    return late.unionByName(future)


def largest_lateness(late: DataFrame) -> DataFrame:
    """Largest lateness per topic: the pad a time-window restore needs."""
    return late.filter(F.col("kind") == "late").groupBy("topic").agg(F.max("lateness").alias("max_lateness"))


def log_breaks(log: DataFrame, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Log records whose offset is not the previous offset of the partition + 1."""
    b = bins.with_previous_offset(bins.binned(log, width, []))
    return (b.filter(F.col("prev").isNotNull() & (F.col("offset") != F.col("prev") + 1))
            .select(F.lit("log").alias("kind"), *TP, F.col("prev").alias("prev_offset"), "offset"))


def restore_breaks(restored: DataFrame, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Restored rows, in target offset order, whose source offset does not exceed the previous
    row's; rows without a readable source offset are skipped."""
    src = provenance_columns(F.col("headers"))["source_offset"]
    r = (restored.select(*TP, "offset", src.alias("src"))
         .filter(F.col("src").isNotNull())
         .withColumn("_bin", bins.offset_bin(F.col("offset"), width)))
    r = bins.with_previous_offset(r, order="offset", value="src", out="prev_src")
    return (r.filter(F.col("prev_src").isNotNull() & (F.col("src") <= F.col("prev_src")))
            .select(F.lit("restore").alias("kind"), *TP, F.col("prev_src").alias("prev_offset"),
                    F.col("src").alias("offset")))


def offset_breaks(log: DataFrame, restored: DataFrame | None = None,
                  width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Breaks in the log's offsets and, given a restored topic, in its source offsets."""
    out = log_breaks(log, width)
    return out if restored is None else out.unionByName(restore_breaks(restored, width))


def partition_profile(log: DataFrame, offsets: DataFrame, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Per partition of one reading: count, time bounds, breaks, late, non-CreateTime, bad magic."""
    unframed = schema_id(F.col("value")).isNull().alias("unframed")
    ranged = in_range(log.select(*TP, "offset", "ts_ms", "ts_type", unframed), offsets)
    b = bins.with_order_carries(bins.binned(ranged, width, ["ts_ms", "ts_type", "unframed"]))
    stats = b.groupBy(*TP).agg(
        F.count("*").alias("count"), F.min("ts_ms").alias("min_ts"), F.max("ts_ms").alias("max_ts"),
        F.count_if(F.col("prev").isNotNull() & (F.col("offset") != F.col("prev") + 1)).alias("breaks"),
        F.count_if(F.col("ts_ms") < F.col("running_max")).alias("late"),
        F.count_if(F.col("ts_type") != 0).alias("not_create_time"),
        F.count_if("unframed").alias("bad_magic"))
    rng = offsets.select(*TP, "log_start", "high_watermark")
    return (rng.join(stats, TP, "left").select(
        *TP, F.coalesce("count", F.lit(0)).alias("count"), "min_ts", "max_ts",
        F.coalesce("breaks", F.lit(0)).alias("breaks"), F.coalesce("late", F.lit(0)).alias("late"),
        F.coalesce("not_create_time", F.lit(0)).alias("not_create_time"),
        F.coalesce("bad_magic", F.lit(0)).alias("bad_magic"),
        (F.coalesce("count", F.lit(0)) == F.col("high_watermark") - F.col("log_start")).alias("count_ok")))


def offsets_for_time(log: DataFrame, offsets: DataFrame, instant: int) -> DataFrame:
    """Per partition of the reading, the lowest offset in range with ts_ms >= ``instant`` (or null)."""
    ranged = in_range(log.select(*TP, "offset", "ts_ms"), offsets)
    first = ranged.groupBy(*TP).agg(
        F.min(F.when(F.col("ts_ms") >= F.lit(instant), F.struct("offset", "ts_ms"))).alias("hit"))
    return (offsets.select(*TP).join(first, TP, "left")
            .select(*TP, F.col("hit.offset").alias("offset"), F.col("hit.ts_ms").alias("ts_ms")))


def batch_fit(log: DataFrame, batch_size: int, max_bytes: int) -> DataFrame:
    """Whether ``batch_size`` copies of the largest record fit a producer request of ``max_bytes``."""
    sized = log.select("topic", record_size(F.col("key"), F.col("value"), F.col("headers")).alias("size"))
    largest = sized.groupBy("topic").agg(F.max("size").alias("largest"))
    needed = F.lit(batch_size) * (F.col("largest") + 80) + 61
    return largest.select("topic", "largest", needed.cast("long").alias("needed"),
                          (needed <= F.lit(max_bytes)).alias("fits"))


def assign_segments(log: DataFrame, segments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every record with the base offset of the last segment whose base is at or below it
    (null when none), carrying ``columns`` of the record along."""
    return bins.with_last_start(log, segments, "base_offset", columns or [])


def segment_stats(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Per broker segment: records held, offset and time bounds (null when empty), index agreement."""
    assigned = assign_segments(log, segments, ["ts_ms"])
    held = (assigned.filter(F.col("base_offset").isNotNull())
            .groupBy(*TP, "base_offset").agg(
                F.count("*").alias("count"), F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"), F.min("ts_ms").alias("min_ts"),
                F.max("ts_ms").alias("max_ts")))
    seg = segments.select(*TP, "base_offset", "index_max_ts", "active").dropDuplicates()
    return (seg.join(held, TP + ["base_offset"], "left").select(
        *TP, "base_offset", F.coalesce("count", F.lit(0)).alias("count"), "first_offset", "last_offset",
        "min_ts", "max_ts",
        (F.col("active") | F.coalesce(F.col("max_ts") == F.col("index_max_ts"),
                                      F.col("max_ts").isNull() & F.col("index_max_ts").isNull())).alias("index_ok")))


def key_placement(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per partition: distinct keys the key hash assigns to it, keyed records stored there, and
    those among them that the hash assigns elsewhere."""
    n = offsets.select(*TP).distinct().groupBy("topic").agg(F.count("*").alias("n"))
    d = (distinct_log(log.filter(F.col("key").isNotNull()), ["key"])
         .join(F.broadcast(n), "topic")
         .withColumn("expected", key_partition(F.col("key"), F.col("n"))))
    keys = (d.select("topic", F.col("expected").alias("partition"), "key").distinct()
            .groupBy(*TP).agg(F.count("*").alias("keys")))
    stored = d.groupBy(*TP).agg(F.count("*").alias("records"),
                                F.count_if(F.col("expected") != F.col("partition")).alias("misplaced"))
    parts = offsets.select(*TP).distinct()
    return (parts.join(keys, TP, "left").join(stored, TP, "left")
            .select(*TP, F.coalesce("keys", F.lit(0)).alias("keys"),
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("misplaced", F.lit(0)).alias("misplaced")))


def snapshot_drift(offsets: DataFrame, segments: DataFrame) -> DataFrame:
    """Differences between the earliest and the latest reading: watermarks and segments."""
    o0 = reading(offsets, "earliest").select(*TP, F.col("log_start").alias("ls0"), F.col("high_watermark").alias("hw0"))
    o1 = reading(offsets, "latest").select(*TP, F.col("log_start").alias("ls1"), F.col("high_watermark").alias("hw1"))
    wm = (o0.join(o1, TP, "full_outer")
          .filter(~F.col("ls0").eqNullSafe(F.col("ls1")) | ~F.col("hw0").eqNullSafe(F.col("hw1")))
          .select(F.lit("watermark").alias("kind"), *TP, F.lit(None).cast("long").alias("base_offset"),
                  F.col("ls0").alias("before_value"), F.col("ls1").alias("after_value")))
    s0 = reading(segments, "earliest").select(*TP, "base_offset", F.col("log_bytes").alias("b0"))
    s1 = reading(segments, "latest").select(*TP, "base_offset", F.col("log_bytes").alias("b1"))
    kind = (F.when(F.col("b1").isNull(), "segment_removed").when(F.col("b0").isNull(), "segment_added")
            .otherwise("segment_resized"))
    seg = (s0.join(s1, TP + ["base_offset"], "full_outer")
           .filter(~F.col("b0").eqNullSafe(F.col("b1")))
           .select(kind.alias("kind"), *TP, "base_offset", F.col("b0").alias("before_value"),
                   F.col("b1").alias("after_value")))
    return wm.unionByName(seg)
