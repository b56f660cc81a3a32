"""Objects written, listed and read by tasks."""

import hashlib

import pyarrow as pa
from pyspark.sql import functions as F


def records(spark, count, per_segment):
    """Made-up records of a topic whose name needs escaping in a folder's name."""
    return spark.range(count).select(
        F.lit("a%b c").alias("topic"), F.lit(3).alias("partition"), F.floor(F.col("id") / per_segment).cast("long").alias("segment"),
        F.col("id").alias("offset"), (F.col("id") * 7 % 5).alias("ts_ms"), F.lit(0).alias("ts_type"), F.lit(None).cast("binary").alias("key"),
        F.col("id").cast("string").cast("binary").alias("value"), F.array().cast("array<struct<key:string,value:binary>>").alias("headers"),
        F.lit(2).cast("long").alias("size"), F.col("id").cast("string").cast("binary").alias("cbytes"))


def test_many_objects_send_little_to_the_driver(spark, tmp_path):
    """Names and commits of files stay in the tasks: only the manifest's own files are committed."""
    from offsetvault.operators import archiving

    log = records(spark, 600, 1).drop("segment", "size", "cbytes")
    none = spark.range(1)
    manifest = archiving.write_archive(spark, log, f"{tmp_path}/a", "a", 1, none, none)
    assert manifest.count() == 600 and len(manifest.inputFiles()) <= 8
    assert not (tmp_path / "a/segments/_SUCCESS").exists()
    assert {r.status for r in archiving.verify_archive_content(spark, f"{tmp_path}/a").select("status").distinct().collect()} == {"ok"}
