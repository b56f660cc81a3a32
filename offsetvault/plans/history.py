"""A topic's history after retention, its state at an instant, and the settings of restored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import bins
from offsetvault.operators.archive import manifest_rows
from offsetvault.operators.readings import TP, reading
from offsetvault.plans.archive_checks import LATEST, SEGMENTS
from offsetvault.plans.restore import KEEP_ALL
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

AUDIT_INSTANT_MS = 1759449600000


def full_history(spark: SparkSession, folder: str, out_dir: str | None = None, backup_suffix: str = "-full") -> DataFrame:
    """Each topic as one log: what the broker still holds, and before that what the full backup holds.

    Writes the records with key, value and headers unchanged, and returns their outline and origin.
    """
    t = Tables(spark, folder)
    live = reading(t.partition_offsets.select(*TP, "observed_at", "log_start", "high_watermark"), "latest")
    columns = ["ts_ms", "ts_type", "key", "value", "headers"]
    held = F.coalesce(F.col("offset").between(F.col("log_start"), F.col("high_watermark") - 1), F.lit(False))
    log = (bins.binned(t.log_records, bins.DEFAULT_WIDTH, columns)
           .join(live.select(*TP, "log_start", "high_watermark"), TP, "left").withColumn("_live", held))
    full = manifest_rows(t.archive_segments).filter(F.col("backup_id").endswith(backup_suffix))
    archived = (bins.members(log.filter(~F.col("_live")), full.select(*TP, "start_offset", "end_offset").distinct(),
                             "start_offset", "end_offset", keep_bin=True)
                .dropDuplicates([*TP, "_bin", "offset"]))
    history = (log.filter("_live").select(*TP, "offset", *columns, F.lit("live").alias("origin"))
               .unionByName(archived.select(*TP, "offset", *columns, F.lit("archive").alias("origin"))))
    out = out_dir or fresh_dir(spark, "history")
    history.write.mode("errorifexists").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(
        *TP, "offset", "ts_ms", F.col("key").cast("string").alias("key"), F.octet_length("value").alias("value_bytes"), "origin")


def state_as_at(spark: SparkSession, folder: str, instant: int = AUDIT_INSTANT_MS) -> DataFrame:
    """Every key's last record before ``instant`` by record time; keys whose last value is null were deleted.

    Values are hashed before the shuffle, and each task keeps one record of a key.
    """
    log = Tables(spark, folder).log_records.filter((F.col("ts_ms") < instant) & F.col("key").isNotNull())
    last = (log.select(*TP, "offset", "ts_ms", "key", F.sha2("value", 256).alias("value_sha256")).groupBy("topic", "key")
            .agg(F.max(F.struct("ts_ms", "offset", "partition", "value_sha256")).alias("r")))
    return (last.filter(F.col("r.value_sha256").isNotNull())
            .select("topic", F.col("key").cast("string").alias("key"), "r.partition", "r.offset", "r.ts_ms", "r.value_sha256"))


def restored_settings(spark: SparkSession, folder: str, overrides: dict[str, str] = KEEP_ALL) -> DataFrame:
    """Each restored topic's settings against those archived, with ``overrides`` in place of archived values."""
    t = Tables(spark, folder)
    runs = t.restore_runs.dropDuplicates(["target_topic"])

    def entries(df: DataFrame, value: str) -> DataFrame:
        return (df.select("target_topic", F.posexplode("configurations").alias("_at", "c")).filter(F.col("c.name").isNotNull())
                .groupBy("target_topic", F.col("c.name").alias("name")).agg(F.max_by("c.value", "_at").alias(value)))

    archived = t.archive_topics.dropDuplicates(["backup_id", "topic"]).select(
        "backup_id", F.col("topic").alias("source_topic"), "configurations")
    forced = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value")) for k, v in overrides.items()])
    wanted = (runs.drop("configurations").join(archived, ["backup_id", "source_topic"], "left")
              .withColumn("configurations", F.concat(F.coalesce("configurations", F.slice(forced, 1, 0)), forced)))
    return (entries(wanted, "expected").join(entries(runs, "actual"), ["target_topic", "name"], "left")
            .select("target_topic", "name", "expected", "actual", F.col("actual").eqNullSafe(F.col("expected")).alias("ok")))


# DuckDB statements of the same results over views named after the tables.
FULL_HISTORY_SQL = f'''
WITH l AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
b AS (SELECT l.*, coalesce(l."offset" >= o.log_start AND l."offset" < o.high_watermark, false) AS live
  FROM l LEFT JOIN ({LATEST}) o ON o.topic = l.topic AND o."partition" = l."partition")
SELECT topic, "partition", "offset", ts_ms, decode(key) AS key, octet_length(value)::INTEGER AS value_bytes,
  CASE WHEN live THEN 'live' ELSE 'archive' END AS origin
FROM b WHERE live OR EXISTS (SELECT 1 FROM ({SEGMENTS}) s WHERE s.backup_id LIKE '%-full' AND s.topic = b.topic
  AND s."partition" = b."partition" AND b."offset" BETWEEN s.start_offset AND s.end_offset)'''

KEY_STATE_SQL = f'''
SELECT topic, decode(key) AS key, "partition", "offset", ts_ms, sha256(value) AS value_sha256 FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) AS n
  FROM log_records WHERE ts_ms < {AUDIT_INSTANT_MS} AND key IS NOT NULL) WHERE n = 1 AND value IS NOT NULL'''
