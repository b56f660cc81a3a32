"""Continuously archive a log read as a stream, exactly once across stops and restarts.

Each micro-batch (``foreachBatch``) keeps the records whose (topic, partition, offset) the
archive does not hold yet, rolls them into size-bounded segments named by their start offset,
writes the segments, and only then publishes the batch's manifest rows. A replayed batch id
rewrites the same segment folders and manifest partition (dynamic partition overwrite) and
ignores its own earlier attempt when looking for archived offsets, so replays are idempotent.
There is no event-time watermark: late records are archived like any other.

Archived offsets are looked up through the manifest: only segments whose offset range holds a
record of the batch are opened, so the work of a batch doesn't grow with the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.functions.paths import is_folder, path_exists
from offsetvault.functions.records import provenance_entries
from offsetvault.operators import bins
from offsetvault.operators.archiving import RECORD_COLUMNS, SEGMENT_COLUMNS, roll_segments, with_segment_start
from offsetvault.operators.segment_files import SEGMENT, read_segments, write_objects

KEY = ["topic", "partition", "offset"]


def log_stream(spark: SparkSession, folder: str, table: str = "log_records", max_files_per_trigger: int | None = None):
    """The log table read as a file stream: new files in the folder become new input.

    The table is a folder of part files, or one or more files named after it in ``folder``.
    """
    own = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, own):
        reader = spark.readStream.schema(spark.read.parquet(own).schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(own)
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema if path_exists(
        spark, f"{folder.rstrip('/')}/{table}.parquet") else None
    reader = spark.readStream.option("pathGlobFilter", f"{table}*.parquet")
    if schema is None:
        schema = spark.read.option("pathGlobFilter", f"{table}*.parquet").parquet(folder).schema
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).parquet(folder)


def _already_archived(spark: SparkSession, archive: str, records: DataFrame, batch_id: int) -> DataFrame | None:
    """Keys in segments that earlier batches published and whose offset range holds one of ``records``."""
    if not path_exists(spark, f"{archive}/manifest"):
        return None
    earlier = (spark.read.parquet(f"{archive}/manifest").filter(F.col("batch_id") < batch_id)
               .select("topic", "partition", "start_offset", "end_offset"))
    near = bins.in_hull(records.select(*KEY), earlier, KEY[:2], "offset", "start_offset", "end_offset")
    touched = (bins.members(bins.binned(near, bins.DEFAULT_WIDTH, []), earlier, "start_offset", "end_offset")
               .select("topic", "partition", F.col("start_offset").alias("segment")).distinct())
    return read_segments(touched, archive).select(*KEY)


def archive_batch(archive: str, segment_max_bytes: int, cluster: str = "source"):
    """The ``foreachBatch`` function appending one micro-batch to ``archive``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select(*KEY, *RECORD_COLUMNS)
        if records.isEmpty():
            return
        held = _already_archived(spark, archive, records, batch_id)
        fresh = records if held is None else records.join(held, KEY, "left_anti")
        # Tasks hold whole segments already, as these were numbered by their first offsets there.
        rolled = (with_segment_start(roll_segments(fresh, segment_max_bytes)).withColumnRenamed("segment_start", "segment")
                  .sortWithinPartitions("topic", "partition", "segment", "offset"))
        origin = provenance_entries(F.col("partition"), F.col("offset"), F.col("ts_ms"), F.lit(cluster))
        written = write_objects(rolled.withColumn("headers", F.concat("headers", origin)), f"{archive}/segments", SEGMENT)
        (written.select(*KEY[:2], *SEGMENT_COLUMNS[2:], "uncompressed_size", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{archive}/manifest"))

    return run


def run_incremental_archive(spark: SparkSession, stream: DataFrame, archive: str, checkpoint: str,
                            segment_max_bytes: int = 6000, cluster: str = "source") -> None:
    """Drain what the stream has now into the archive and stop (``availableNow``)."""
    q = (stream.writeStream.foreachBatch(archive_batch(archive, segment_max_bytes, cluster))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def archived_records(spark: SparkSession, archive: str) -> DataFrame:
    """Records of published segments, as the log held them plus provenance headers."""
    published = spark.read.parquet(f"{archive}/manifest").select("topic", "partition", F.col("start_offset").alias("segment"))
    return read_segments(published.distinct(), archive).drop("segment")
