"""Day fingerprints of a log: the shared definition of "the same data".

Two copies of a log hold the same data when, per topic, partition and UTC day, they agree on
count, time bounds, offset bounds and the ordered SHA-256 of the records' canonical bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetvault.functions.records import canonical_bytes, day_number, provenance_columns
from offsetvault.operators.digest import ordered_digest

BUCKET_COLUMNS = ["topic", "partition", "day", "count", "min_ts", "max_ts",
                  "first_offset", "last_offset", "sha256"]


def record_fingerprints(records: DataFrame) -> DataFrame:
    """Adds ``day_num`` (days since epoch) and ``cbytes`` (canonical bytes) to each record."""
    return records.withColumn("day_num", day_number(F.col("ts_ms"))).withColumn(
        "cbytes", canonical_bytes(F.col("partition"), F.col("offset"), F.col("ts_ms"),
                                  F.col("key"), F.col("value"), F.col("headers")))


def day_digests(records: DataFrame) -> DataFrame:
    """One bucket per topic, partition and UTC day, hashed in offset order.

    Records equal in (topic, partition, offset) are hashed once; the copies meet in the same
    task because they share the bucket key, so no separate de-duplication shuffle is needed.
    """
    fp = record_fingerprints(records.select("topic", "partition", "offset", "ts_ms", "key", "value", "headers"))
    buckets = ordered_digest(fp, ["topic", "partition", "day_num"], ["offset"], "cbytes",
                             "ts_ms", "offset", dedup_col="offset")
    return buckets.select("topic", "partition", F.date_from_unix_date("day_num").alias("day"),
                          *BUCKET_COLUMNS[3:])


def restored_day_digests(restored: DataFrame) -> DataFrame:
    """Buckets of a restored topic by source partition and day, hashed in target order.

    The canonical bytes use the source partition and offset from the provenance headers, so a
    faithful restore reproduces the source buckets, while a reordered one changes the hash even
    when every record survives. Rows without a readable 8-byte offset header are skipped; a
    record restored twice is hashed twice.
    """
    prov = provenance_columns(F.col("headers"))
    rows = (restored.select("partition", "offset", "ts_ms", "key", "value", "headers",
                            prov["source_partition"].alias("src_partition"),
                            prov["source_offset"].alias("src_offset"))
            .filter(F.col("src_offset").isNotNull() & F.col("src_partition").isNotNull()))
    fp = rows.withColumn("day_num", day_number(F.col("ts_ms"))).withColumn(
        "cbytes", canonical_bytes(F.col("src_partition"), F.col("src_offset"), F.col("ts_ms"),
                                  F.col("key"), F.col("value"), F.col("headers")))
    fp = fp.withColumnRenamed("partition", "target_partition").withColumnRenamed("src_partition", "partition")
    buckets = ordered_digest(fp, ["partition", "day_num"], ["offset", "target_partition"], "cbytes",
                             "ts_ms", "src_offset")
    return buckets.select("partition", F.date_from_unix_date("day_num").alias("day"), "count", "min_ts",
                          "max_ts", "first_offset", "last_offset", "sha256")


def copied_day_digests(copies: DataFrame) -> DataFrame:
    """Buckets of restored topics by their own partition and day, hashed in target order with source offsets."""
    rows = (copies.withColumn("src_offset", provenance_columns(F.col("headers"))["source_offset"])
            .filter(F.col("src_offset").isNotNull()))
    fp = rows.select("topic", "partition", "offset", "src_offset", "ts_ms", day_number(F.col("ts_ms")).alias("day_num"),
                     canonical_bytes(F.col("partition"), F.col("src_offset"), F.col("ts_ms"), F.col("key"), F.col("value"),
                                     F.col("headers")).alias("cbytes"))
    buckets = ordered_digest(fp, ["topic", "partition", "day_num"], ["offset"], "cbytes", "ts_ms", "src_offset",
                             dedup_col="offset")
    return buckets.select("topic", "partition", F.date_from_unix_date("day_num").alias("day"), *BUCKET_COLUMNS[3:])
