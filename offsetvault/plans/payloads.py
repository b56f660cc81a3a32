"""Payload jobs: framing, decoding, readable export, schema comparison and migration, table to log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import payloads as PL
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

TELEMETRY_PREFIX = "plant-telemetry-"
EXPORT_SCHEMA = ("topic string, partition int, offset long, ts_ms long, key_text string, schema_id long, "
                 "decoded string, error string, headers_json string")


def readable_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Readable rows of the whole log, written as JSON lines and returned from the written files."""
    t = Tables(spark, folder)
    rows = PL.readable_export(t.log_records, PL.registry_schemas(t.schema_registry))
    out = out_dir or fresh_dir(spark, "export")
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{out}/records")
    return spark.read.schema(EXPORT_SCHEMA).json(f"{out}/records")


def decode_values(spark: SparkSession, folder: str, topic_prefix: str = TELEMETRY_PREFIX) -> DataFrame:
    t = Tables(spark, folder)
    return PL.decode_values(t.log_records, PL.registry_schemas(t.schema_registry), topic_prefix)


def device_days(spark: SparkSession, folder: str, topic_prefix: str = TELEMETRY_PREFIX) -> DataFrame:
    """Daily summary of every device's readings, to keep when the raw history is only in the archive."""
    return PL.device_days(decode_values(spark, folder, topic_prefix))


def decode_sample_check(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    t = Tables(spark, folder)
    return PL.decode_sample_check(t.restored_records, PL.registry_schemas(t.schema_registry), n)


def compare_schemas(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return PL.compare_schemas(PL.used_schema_ids(t.log_records), t.schema_registry)


def schema_migration(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import plan for the schemas the log uses; writes the export and a gate that fails on unknown IDs."""
    t = Tables(spark, folder)
    used = PL.used_schema_ids(t.log_records).cache()
    plan = PL.schema_migration(used, t.schema_registry)
    out = out_dir or fresh_dir(spark, "schemas")
    PL.schema_export(used, t.schema_registry).write.mode("errorifexists").parquet(f"{out}/export")
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    written = spark.read.parquet(f"{out}/plan")
    (written.agg(F.count_if(F.col("action") == "unknown").alias("n"))
     .select(F.lit("schema-export").alias("phase"), F.lit("all_ids_known").alias("name"), (F.col("n") == 0).alias("passed"),
             F.format_string("%d used IDs unknown to the source registry", "n").alias("detail"))
     .write.mode("errorifexists").parquet(f"{out}/gates"))
    used.unpersist()
    return written


def table_to_log(spark: SparkSession, folder: str, partitions: int = 6, first_id: int = 3, second_id: int = 4) -> DataFrame:
    return PL.table_to_log(Tables(spark, folder).events, partitions, first_id, second_id)
