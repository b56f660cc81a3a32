"""Merging an archive's many small objects into fewer large ones.

A task streams a few adjoining objects into one, so no record is shuffled. An archive's manifests are numbered, and readers take
the highest number that was written completely: the new objects count from one moment to the next, and a merge that stops
half-way leaves the archive as it was. Replaced objects are only listed, for the store to delete once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offsetvault.functions.paths import path_exists
from offsetvault.operators import objects as OB
from offsetvault.operators.archive import BK, manifest_rows
from offsetvault.session import ship_package

MERGED = "object string, offset long, ts_ms long, ts_type int, key binary, value binary, headers array<struct<key:string,value:binary>>"
STORED = ["object_key", "path", "size_bytes", "sha256", "record_count", "min_ts", "max_ts"]


def merge_plan(segments: DataFrame, target_bytes: int) -> DataFrame:
    """Segments with the ``first_offset`` of the object each goes to.

    Only segments that adjoin without a gap share an object. A new one starts whenever the record bytes before a segment pass a
    further multiple of ``target_bytes``.
    """
    in_order = Window.partitionBy(*BK).orderBy("start_offset", "object_key")
    in_run = Window.partitionBy(*BK, "_run").orderBy("start_offset", "object_key").rowsBetween(Window.unboundedPreceding, -1)
    starts_run = F.coalesce(F.col("start_offset") != F.lag("end_offset").over(in_order) + 1, F.lit(True))
    return (manifest_rows(segments).withColumn("_starts", starts_run.cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
            .withColumn("_part", F.floor(F.coalesce(F.sum("uncompressed_size").over(in_run), F.lit(0)) / target_bytes))
            .withColumn("first_offset", F.min("start_offset").over(Window.partitionBy(*BK, "_run", "_part")))
            .select(*BK, "object_key", "start_offset", "end_offset", "first_offset", "uncompressed_size"))


def current_version(spark: SparkSession, archive: str) -> int:
    """The number of merges that the archive's readers see."""
    version = 0
    while path_exists(spark, f"{archive}/manifests/{version + 1}/_SUCCESS"):
        version += 1
    return version


def current_manifest(spark: SparkSession, archive: str) -> DataFrame:
    """The manifest that readers of the archive must use now."""
    version = current_version(spark, archive)
    return spark.read.parquet(f"{archive}/manifests/{version}" if version else f"{archive}/manifest")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ["offset", *OB.RECORD_COLUMNS]
    for batch in batches:
        for row in batch.to_pylist():
            for path in row["path"]:
                system, name = OB.located(path)
                with system.open_input_file(name) as source:
                    for records in pq.ParquetFile(source).iter_batches(1024, columns=columns):
                        yield pa.RecordBatch.from_arrays([pa.array([row["object"]] * len(records)), *(records.column(c) for c in columns)], ["object", *columns])


def compact(spark: SparkSession, archive: str, segments: DataFrame, target_bytes: int) -> DataFrame:
    """Merge the objects of an archive written by ``store_segments`` and switch its readers to the result.

    ``segments`` are the manifest rows behind the archive's objects: those it was stored from, later its ``current_manifest``. A
    missing, damaged or unknown object stops the merge before anything is written. Objects that stay alone are kept as they are.
    Returns a row for each object: offsets (end inclusive), merged (its segments), record_count, min_ts and max_ts. Segments
    without records have rows too, but no object.
    """
    ship_package(spark)
    version, place = current_version(spark, archive) + 1, [*BK, "start_offset"]
    work = f"{archive}/merges/{version}-{uuid.uuid4().hex}"
    stored = current_manifest(spark, archive)
    OB.refuse_damaged(stored)
    unknown = stored.join(segments, "object_key", "left_anti").select("object_key").first()
    if unknown:
        raise ValueError(f"the manifest rows lack the stored object {unknown.object_key}")
    merge_plan(segments, target_bytes).write.parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    ranges = plan.groupBy(*BK, F.col("first_offset").alias("start_offset")).agg(
        F.max("end_offset").alias("end_offset"), F.sum("uncompressed_size").alias("uncompressed_size"), F.count("*").alias("merged"))
    part = F.struct("start_offset", *STORED)
    parts = (plan.select("object_key", "start_offset", "first_offset").join(stored.drop("start_offset"), "object_key")
             .groupBy(*BK, F.col("first_offset").alias("start_offset")).agg(F.array_sort(F.collect_list(part)).alias("parts")))
    objects = parts.filter(F.size("parts") == 1).select(*place, F.explode("parts").alias("o")).select(*place, *[f"o.{c}" for c in STORED])
    joined = parts.filter(F.size("parts") > 1).withColumn("object", F.sha1(F.to_json(F.struct(*place))))
    total = joined.select(F.explode("parts.size_bytes").alias("n")).agg(F.sum("n")).first()[0]
    if total:
        tasks = max(spark.sparkContext.defaultParallelism, -(-total // OB.TASK_BYTES))
        merged = joined.select("object", "parts.path").repartition(tasks, "object").mapInArrow(_merged, MERGED).sortWithinPartitions("object", "offset")
        OB.written_objects(merged, f"{work}/segments").write.parquet(f"{work}/objects")
        key = F.concat_ws("/", "backup_id", F.lit(f"merged-{version}"), "object")
        new = joined.join(spark.read.parquet(f"{work}/objects"), "object").withColumn("object_key", key)
        objects = objects.unionByName(new.select(*place, *STORED))
    objects.join(ranges.drop("merged"), place).write.parquet(f"{archive}/manifests/{version}")
    current = current_manifest(spark, archive)
    stored.join(current, "object_key", "left_anti").select("object_key", "path").write.parquet(f"{work}/objects_to_delete")
    return (ranges.join(current.select(*place, "record_count", "min_ts", "max_ts"), place, "left")
            .select(*place, "end_offset", "merged", F.coalesce("record_count", F.lit(0)).alias("record_count"), "min_ts", "max_ts"))
