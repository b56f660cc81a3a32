"""Read archive manifest documents back into flat tables.

A manifest is one JSON document per archive: ``{created_at, topics: [{name,
original_partition_count, configurations: {name: value}, partitions: [{partition_id,
segments, gaps, pruned}]}]}``. Documents are parsed with an explicit schema (nothing is
inferred) and exploded into the manifest, gap, pruned and topic tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()), T.StructField("record_count", T.LongType()),
    T.StructField("start_timestamp", T.LongType()), T.StructField("end_timestamp", T.LongType()),
    T.StructField("uncompressed_size", T.LongType()), T.StructField("compressed_size", T.LongType())])
GAP = T.StructType([T.StructField("start_offset", T.LongType()), T.StructField("end_offset", T.LongType()),
                    T.StructField("reason", T.StringType())])
PRUNED = T.StructType([T.StructField("start_offset", T.LongType()), T.StructField("end_offset", T.LongType()),
                       T.StructField("segments", T.LongType()), T.StructField("bytes", T.LongType()),
                       T.StructField("cutoff_timestamp", T.LongType())])
PARTITION = T.StructType([T.StructField("partition_id", T.IntegerType()),
                          T.StructField("segments", T.ArrayType(SEGMENT)), T.StructField("gaps", T.ArrayType(GAP)),
                          T.StructField("pruned", T.ArrayType(PRUNED))])
TOPIC = T.StructType([T.StructField("name", T.StringType()), T.StructField("original_partition_count", T.IntegerType()),
                      T.StructField("configurations", T.MapType(T.StringType(), T.StringType())),
                      T.StructField("partitions", T.ArrayType(PARTITION))])
MANIFEST = T.StructType([T.StructField("created_at", T.LongType()), T.StructField("topics", T.ArrayType(TOPIC))])


def parse_documents(docs: DataFrame, text: str = "manifest") -> DataFrame:
    """``docs`` (backup_id, manifest JSON text) to (backup_id, m) with ``m`` the parsed document."""
    return docs.select("backup_id", F.from_json(F.col(text), MANIFEST).alias("m"))


def read_manifest_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Manifest files (one document each, ``<backup_id>/manifest.json``) as (backup_id, m)."""
    raw = spark.read.option("multiLine", "true").schema(MANIFEST).json(paths)
    return raw.select(F.regexp_extract(F.input_file_name(), r"([^/]+)/manifest\.json$", 1).alias("backup_id"),
                      F.struct("created_at", "topics").alias("m"))


def _partitions(parsed: DataFrame) -> DataFrame:
    t = parsed.select("backup_id", F.explode("m.topics").alias("t"))
    return t.select("backup_id", F.col("t.name").alias("topic"), F.explode("t.partitions").alias("p"))


def manifest_segments(parsed: DataFrame) -> DataFrame:
    """One row per segment: the manifest table."""
    p = _partitions(parsed).select("backup_id", "topic", F.col("p.partition_id").alias("partition"),
                                   F.explode("p.segments").alias("s"))
    return p.select("backup_id", "topic", "partition", F.col("s.key").alias("object_key"), "s.start_offset",
                    "s.end_offset", "s.record_count", "s.start_timestamp", "s.end_timestamp", "s.uncompressed_size",
                    "s.compressed_size")


def manifest_ranges(parsed: DataFrame) -> DataFrame:
    """Gap (end exclusive) and pruned (end inclusive) ranges, in the archive range table's shape."""
    p = _partitions(parsed).select("backup_id", "topic", F.col("p.partition_id").alias("partition"), "p")
    gaps = p.select("backup_id", "topic", "partition", F.explode("p.gaps").alias("g")).select(
        "backup_id", "topic", "partition", F.lit("gap").alias("kind"), "g.start_offset", "g.end_offset", "g.reason",
        F.lit(None).cast("long").alias("segments"), F.lit(None).cast("long").alias("bytes"),
        F.lit(None).cast("long").alias("cutoff_timestamp"))
    pruned = p.select("backup_id", "topic", "partition", F.explode("p.pruned").alias("g")).select(
        "backup_id", "topic", "partition", F.lit("pruned").alias("kind"), "g.start_offset", "g.end_offset",
        F.lit(None).cast("string").alias("reason"), "g.segments", "g.bytes", "g.cutoff_timestamp")
    return gaps.unionByName(pruned)


def manifest_topics(parsed: DataFrame) -> DataFrame:
    """Captured topic settings per archive, settings as (name, value) entries sorted by name."""
    t = parsed.select("backup_id", F.col("m.created_at").alias("created_at"), F.explode("m.topics").alias("t"))
    return t.select("backup_id", F.col("t.name").alias("topic"), F.timestamp_millis("created_at").alias("created_at"),
                    F.col("t.original_partition_count").alias("original_partition_count"),
                    F.array_sort(F.transform(F.map_entries("t.configurations"),
                                             lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))))
                    .alias("configurations"))
