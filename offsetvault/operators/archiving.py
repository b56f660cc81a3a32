"""Writing archives: roll a log into size-bounded segments and store them with a manifest.

A record's segment is ``floor(bytes of earlier records in the partition / segment_max_bytes)``;
the running byte count is carried across offset bins, so rolling never needs a whole
partition in one task. Each segment is written as one Parquet object and hashed as stored, and
the manifest is written last so a reader never sees objects it does not list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offsetvault.functions.paths import path_exists, qualified
from offsetvault.functions.records import canonical_bytes, provenance_entries, record_size
from offsetvault.operators import bins
from offsetvault.operators.digest import ordered_digest
from offsetvault.operators.objects import with_stored_hash
from offsetvault.operators.segment_files import located, read_segments, segment_files, segments_stored, write_objects

SEGMENT_COLUMNS = ["topic", "partition", "start_offset", "end_offset", "record_count", "start_timestamp",
                   "end_timestamp", "min_ts", "max_ts"]
RECORD_COLUMNS = ["ts_ms", "ts_type", "key", "value", "headers"]


def roll_segments(records: DataFrame, segment_max_bytes: int, width: int = bins.DEFAULT_WIDTH) -> DataFrame:
    """Each de-duplicated record with ``size`` and its segment number ``run`` within the partition."""
    # Sizes are taken before the exchange, so that summing them up doesn't shuffle the values once more.
    sized = records.withColumn("size", record_size(F.col("key"), F.col("value"), F.col("headers")))
    b = bins.binned(sized, width, [*RECORD_COLUMNS, "size"])
    b = bins.with_running_sum_before(b, "size", "_before")
    return b.withColumn("run", F.floor(F.col("_before") / F.lit(segment_max_bytes)).cast("long")).drop("_bin", "_before")


def with_segment_start(rolled: DataFrame) -> DataFrame:
    """Adds ``segment_start``, the first offset of each record's segment (for naming segments by
    start offset, as an append-only archive does)."""
    return rolled.withColumn("segment_start", F.min("offset").over(Window.partitionBy("topic", "partition", "run")))


def stored_objects(spark: SparkSession, target: str, backup_id: str, bucket: str = "primary", hashes: bool = True) -> DataFrame:
    """The segment objects under ``target`` as a store lists them: bucket, object_key, size_bytes, last_modified and
    the SHA-256 of the stored bytes, read as a stream. Without ``hashes`` no object is opened."""
    files = segment_files(segments_stored(spark, target), target)
    sha256 = [F.col("stored_sha256").alias("sha256")] if hashes else []
    files = with_stored_hash(files) if hashes else files
    key = F.concat(F.lit(f"{backup_id}/"), F.regexp_extract("path", r"/(segments/topic=[^/]+/partition=[^/]+/segment=[^/]+/[^/]+)$", 1))
    return files.select(F.lit(bucket).alias("bucket"), key.alias("object_key"), "size_bytes", "last_modified", *sha256)


def _segment_number(object_key: str = "object_key") -> "F.Column":
    return F.regexp_extract(object_key, r"/segment=(-?[0-9]+)/", 1).cast("long")


def write_archive(spark: SparkSession, records: DataFrame, target: str, backup_id: str, segment_max_bytes: int,
                  topics: DataFrame, groups: DataFrame, cluster: str = "source",
                  created_at_ms: int | None = None) -> DataFrame:
    """Archive ``records`` under ``target`` and return the manifest rows.

    Layout: ``segments/topic=/partition=/segment=<number>`` with one Parquet object each, ``topics``
    (captured configuration), ``consumer-groups-snapshot`` and, last, ``manifest``: one row per
    segment with its object's key, size and SHA-256 as stored, offsets, times, record bytes, and
    ``content_sha256``, the ordered hash of its records. Refuses a target that already exists.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"archive target {target} is not empty")
    topics.write.parquet(f"{target}/topics")
    groups.write.parquet(f"{target}/consumer-groups-snapshot")
    # One exchange: tasks write the objects from this partitioning and hash the same sorted rows.
    placed = (roll_segments(records, segment_max_bytes).withColumnRenamed("run", "segment")
              .repartition("topic", "partition", "segment").sortWithinPartitions("topic", "partition", "segment", "offset"))
    record = [F.col(c) for c in ("partition", "offset", "ts_ms")]
    stored = placed.select(
        "topic", "partition", "segment", "offset", "ts_ms", "ts_type", "key", "value",
        F.concat("headers", provenance_entries(*record, F.lit(cluster))).alias("headers"), "size",
        canonical_bytes(*record, F.col("key"), F.col("value"), F.col("headers")).alias("cbytes"))
    created = F.lit(created_at_ms).cast("long") if created_at_ms is not None else F.unix_millis(F.current_timestamp())
    # The manifest's job writes the objects; its rows appear when all of them are complete.
    (write_objects(stored, f"{target}/segments", ["topic", "partition", "segment"])
     .select(F.lit(backup_id).alias("backup_id"), "topic", "partition",
             F.concat(F.lit(f"{backup_id}/segments/"), "name").alias("object_key"), *SEGMENT_COLUMNS[2:], "uncompressed_size",
             F.col("size_bytes").alias("compressed_size"), "sha256", "content_sha256", F.timestamp_millis(created).alias("uploaded_at"))
     .write.parquet(f"{target}/manifest"))
    return spark.read.parquet(f"{target}/manifest")


def captured_topics(topics: DataFrame, offsets: DataFrame, backup_id: str, overrides: dict[str, str]) -> DataFrame:
    """Topic settings captured with an archive: the latest known settings of each archived topic,
    with ``overrides`` applied (an archive pins ``retention.ms`` to -1 while it runs), and the
    partition count of the reading."""
    names = list(overrides)
    latest = (topics.withColumn("_r", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("created_at").desc())))
              .filter(F.col("_r") == 1).select("topic", "configurations"))
    parts = offsets.groupBy("topic").agg(F.countDistinct("partition").cast("int").alias("original_partition_count"))
    kept = F.filter("configurations", lambda c: ~c["name"].isin(names))
    added = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value")) for k, v in overrides.items()])
    return (parts.join(latest, "topic", "left")
            .select(F.lit(backup_id).alias("backup_id"), "topic", F.current_timestamp().alias("created_at"),
                    "original_partition_count",
                    F.concat(F.coalesce(kept, F.array().cast("array<struct<name:string,value:string>>")), added)
                    .alias("configurations")))


def stored_records(spark: SparkSession, target: str, skip_damaged: bool = False) -> DataFrame:
    """Records of an archive written by ``write_archive``, with their segment numbers. With ``skip_damaged``, what can't be read
    of an object is left out."""
    return read_segments(segments_stored(spark, target), target, skip_damaged)


def verify_archive_content(spark: SparkSession, target: str) -> DataFrame:
    """Per manifest segment: whether the stored rows give back its count, offsets and content hash.

    Status is 'ok', 'missing' (no stored rows), or 'count_mismatch', 'offset_mismatch',
    'hash_mismatch' in that order. Rows whose segment the manifest lacks are reported as
    'unlisted'. A segment's rows are read, sorted and hashed in one task, so no record is shuffled.
    """
    manifest = spark.read.parquet(f"{target}/manifest")
    rows = stored_records(spark, target).withColumnRenamed("segment", "run")
    fp = rows.withColumn("cbytes", canonical_bytes(F.col("partition"), F.col("offset"), F.col("ts_ms"),
                                                   F.col("key"), F.col("value"), F.col("headers")))
    fp = fp.select("topic", "partition", "run", "offset", "ts_ms", "cbytes").sortWithinPartitions("topic", "partition", "run", "offset")
    got = ordered_digest(fp, ["topic", "partition", "run"], ["offset"], "cbytes", "ts_ms", "offset", presorted=True)
    m = manifest.withColumn("run", _segment_number()).alias("m")
    g = got.alias("g")
    j = m.join(g, (F.col("m.topic") == F.col("g.topic")) & (F.col("m.partition") == F.col("g.partition"))
               & (F.col("m.run") == F.col("g.run")), "full_outer")
    status = (F.when(F.col("m.object_key").isNull(), "unlisted").when(F.col("g.count").isNull(), "missing")
              .when(F.col("g.count") != F.col("m.record_count"), "count_mismatch")
              .when((F.col("g.first_offset") != F.col("m.start_offset")) | (F.col("g.last_offset") != F.col("m.end_offset")),
                    "offset_mismatch")
              .when(~F.col("g.sha256").eqNullSafe(F.col("m.content_sha256")), "hash_mismatch").otherwise("ok"))
    return j.select(F.coalesce("m.topic", "g.topic").alias("topic"), F.coalesce("m.partition", "g.partition").alias("partition"),
                    F.coalesce("m.start_offset", "g.first_offset").alias("start_offset"),
                    F.col("m.object_key").alias("object_key"), status.alias("status"))


def _copier(source: str, replica: str):
    """Copies the objects named in a batch, byte by byte; a name appears only once its object is complete."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (here, old_root), (there, new_root) = located(source), located(replica)
        for batch in batches:
            for name, size in zip(batch.column("name").to_pylist(), batch.column("size_bytes").to_pylist()):
                old, new = f"{old_root}/{name}", f"{new_root}/{name}"
                if there.get_file_info(new).size == size:  # an earlier attempt of this task got so far
                    continue
                folder, _, file = new.rpartition("/")
                there.create_dir(folder, recursive=True)
                unfinished = f"{folder}/.{file}.{uuid.uuid4().hex}"
                with here.open_input_stream(old) as data, there.open_output_stream(unfinished) as out:
                    while chunk := data.read(8 << 20):
                        out.write(chunk)
                there.move(unfinished, new)
            yield batch

    return copy


def replicate_archive(spark: SparkSession, source: str, replica: str) -> DataFrame:
    """Copy an archive to ``replica``: the stored objects that the replica lacks, byte by byte under their own keys, then
    the metadata, and the replica's manifest last. Returns the replica's content check."""
    named = lambda target: stored_objects(spark, target, "", hashes=False).select(F.ltrim("object_key", F.lit("/")).alias("name"), "size_bytes")
    todo = named(source)
    if path_exists(spark, f"{replica}/segments"):
        todo = todo.join(named(replica), ["name", "size_bytes"], "left_anti")
    (todo.mapInArrow(_copier(qualified(spark, source), qualified(spark, replica)), todo.schema)
     .write.format("noop").mode("overwrite").save())
    for part in ("topics", "consumer-groups-snapshot", "manifest"):
        if not path_exists(spark, f"{replica}/{part}"):
            spark.read.parquet(f"{source}/{part}").write.parquet(f"{replica}/{part}")
    return verify_archive_content(spark, replica)
