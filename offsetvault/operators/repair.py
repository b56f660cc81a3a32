"""Where the damaged and missing parts of an archive can be recovered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetvault.operators.archive import BK, manifest_rows, verify_objects
from offsetvault.operators.readings import TP

DAMAGED = ["missing", "hash_mismatch", "size_mismatch"]


def damages(segments: DataFrame, ranges: DataFrame, objects: DataFrame) -> DataFrame:
    """Segments whose primary object is missing or differs from the manifest, and gaps; offsets are inclusive.

    Pruned ranges were dropped on purpose and are none.
    """
    seg = manifest_rows(segments).select(*BK, "object_key", "start_offset", "end_offset", "sha256", "compressed_size")
    bad = (verify_objects(segments, objects).filter(F.col("status").isin(DAMAGED)).select("object_key", F.col("status").alias("damage"))
           .join(seg, "object_key"))
    gaps = ranges.filter(F.col("kind") == "gap").select(*BK, F.lit("gap").alias("damage"), "start_offset", (F.col("end_offset") - 1).alias("end_offset")).distinct()
    return bad.unionByName(gaps, allowMissingColumns=True)


def sound_stretches(segments: DataFrame, objects: DataFrame) -> DataFrame:
    """Longest offset ranges that each backup's sound segments cover together: adjoining and overlapping ones are one."""
    sound = verify_objects(segments, objects).filter(F.col("status") == "ok").select("object_key")
    seg = manifest_rows(segments).join(sound, "object_key", "left_semi").select(*BK, "start_offset", "end_offset").filter("end_offset >= start_offset")
    w = Window.partitionBy(*BK).orderBy("start_offset", "end_offset")
    reached = F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start_offset") - 1, 0).otherwise(1)
    return (seg.withColumn("_opens", opens).withColumn("_stretch", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*BK, "_stretch").agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")).drop("_stretch"))


def covering_backup(damaged: DataFrame, stretches: DataFrame) -> DataFrame:
    """The alphabetically first other backup of which one stretch holds a whole damaged range: columns of ``damaged`` and from_backup.

    Stretches of a backup don't overlap, so only the last one that starts at or before the range can hold it. It is found
    in one ordered pass over both, not by comparing ranges with stretches.
    """
    ranges = damaged.select(*BK, "start_offset", "end_offset").distinct().withColumnRenamed("backup_id", "_for")
    others = stretches.select(*BK).distinct()
    asked = ranges.join(others, TP).filter(F.col("backup_id") != F.col("_for"))
    line = asked.unionByName(stretches.withColumn("_reach", F.col("end_offset")), allowMissingColumns=True)
    last = Window.partitionBy(*BK).orderBy("start_offset", F.col("_reach").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (line.withColumn("_reach", F.last("_reach", ignorenulls=True).over(last))
             .filter(F.col("_for").isNotNull() & (F.col("_reach") >= F.col("end_offset")))
             .groupBy(F.col("_for").alias("backup_id"), *TP, "start_offset", "end_offset").agg(F.min("backup_id").alias("from_backup")))
    return damaged.join(found, [*BK, "start_offset", "end_offset"], "left")


def repair_plan(segments: DataFrame, ranges: DataFrame, objects: DataFrame, offsets: DataFrame) -> DataFrame:
    """For each damage the first place that still has all of it: 'replica', 'archive' (another backup, from_backup),
    'log' (``offsets`` is the broker's latest reading), or 'lost'."""
    d = covering_backup(damages(segments, ranges, objects), sound_stretches(segments, objects))
    copies = (objects.filter(F.col("bucket") == "replica").dropDuplicates(["object_key"])
              .select("object_key", F.lower("sha256").alias("_copy"), F.col("size_bytes").alias("_size")))
    d = d.join(copies, "object_key", "left").join(F.broadcast(offsets.select(*TP, "log_start", "high_watermark")), TP, "left")
    same = (F.col("_copy") == F.lower("sha256")) & F.coalesce(F.col("_size") == F.col("compressed_size"), F.lit(True))
    readable = (F.col("start_offset") >= F.col("log_start")) & (F.col("end_offset") < F.col("high_watermark"))
    source = (F.when(same, "replica").when(F.col("from_backup").isNotNull(), "archive").when(readable, "log").otherwise("lost"))
    return (d.withColumn("source", source)
            .select(*BK, "damage", "object_key", "start_offset", "end_offset", "source", F.when(F.col("source") == "archive", F.col("from_backup")).alias("from_backup")))
