"""Offloading topics: the archive takes over the old records, and the log keeps the last days.

Records leave the log only after the stored objects have given back every day of it. A topic that fails a gate keeps
its whole log, and the others go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import contents as C
from offsetvault.operators import retention as R
from offsetvault.operators.archive import BK
from offsetvault.operators.archiving import stored_records
from offsetvault.operators.fingerprint import day_digests
from offsetvault.operators.readings import TP, distinct_log, in_range, reading
from offsetvault.plans.archive_write import SEGMENT_MAX_BYTES, archive_backup
from offsetvault.plans.profile import NOW_MS
from offsetvault.plans.retention import MARGIN_MS, RETENTION_MS, change_gates
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

#: Gates in the order in which they are reported: a topic names the first that it fails.
GATES = ("proven", "unambiguous", "not_emptied", "acknowledged")


def offload_topics(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS, margin_ms: int = MARGIN_MS,
                   acknowledged: list[str] | None = None, segment_max_bytes: int = SEGMENT_MAX_BYTES,
                   out_dir: str | None = None) -> DataFrame:
    """Archive every topic, then lower the retention of those whose archive is proven (see ``lower_retention``)."""
    out = out_dir or fresh_dir(spark, "offload")
    archive_backup(spark, folder, out_dir=out, backup_id="archive", segment_max_bytes=segment_max_bytes)
    return lower_retention(spark, folder, f"{out}/archive", f"{out}/retention", now, retention_ms, margin_ms, acknowledged)


def lower_retention(spark: SparkSession, folder: str, archive: str, out: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS,
                    margin_ms: int = MARGIN_MS, acknowledged: list[str] | None = None) -> DataFrame:
    """Per topic: records read back from ``archive``, the gate that blocks it or null, and what its log frees.

    Objects that are damaged or gone count as records lost, which blocks their topics only. Writes under ``out``, in this
    order: ``read_back`` (day fingerprints of the stored records), ``differing_days``, ``gates``, ``blocking_groups``
    (consumers that would lose records without having agreed), and ``log``, the records that remain.
    """
    t = Tables(spark, folder)
    offsets = reading(t.partition_offsets, "earliest")
    backup = F.lit("archive").alias("backup_id")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    stored = stored_records(spark, archive, skip_damaged=True).select(backup, "*")
    days = written(C.read_back_days(stored, copies_once=False), "read_back")
    source = day_digests(in_range(t.log_records, offsets))
    differing = written(C.differing_days(offsets.select(backup, *TP), source, days).select(*BK, "day", "source", "stored"), "differing_days")

    plan = R.retention_plan(reading(t.broker_segments, "earliest"), offsets, now, retention_ms)
    changes, impact = change_gates(t, R.predicted_starts(plan), now, retention_ms, margin_ms, acknowledged)
    topics = offsets.select("topic").distinct()
    unproven = differing.select("topic").distinct().withColumn("_bad", F.lit(True))
    proven = topics.join(unproven, "topic", "left").select("topic", F.lit("proven").alias("gate"), F.col("_bad").isNull().alias("passed"))
    gates = written(proven.unionByName(changes), "gates")
    written(impact.filter(~F.col("acknowledged")).select("topic", "group_id").distinct(), "blocking_groups")

    place = F.array_position(F.array(*map(F.lit, GATES)), F.col("gate"))
    blocked = gates.groupBy("topic").agg(F.min_by("gate", F.when(~F.col("passed"), place)).alias("blocked_by"))
    lowered = plan.join(blocked.filter(F.col("blocked_by").isNull()), "topic", "left_semi")
    # Retention deletes the first segments of a partition: one span of offsets, up to the first base that stays.
    spans = lowered.groupBy(*TP).agg(
        F.min("base_offset").alias("_from"), F.min(F.when(~F.col("deleted"), F.col("base_offset"))).alias("_to"),
        F.sum(F.when(F.col("deleted"), F.col("log_bytes"))).alias("_bytes"))
    gone = (F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_to"))
    bounds = F.broadcast(spans.drop("_bytes"))
    remaining = t.log_records.join(bounds, TP, "left").filter(~F.coalesce(gone, F.lit(False)))
    written(remaining.select(*t.log_records.columns), "log")

    records = days.groupBy("topic").agg(F.sum("count").alias("records"))
    freed = distinct_log(t.log_records.join(bounds, TP).filter(gone)).groupBy("topic").agg(F.count("*").alias("freed_records"))
    sizes = spans.groupBy("topic").agg(F.sum("_bytes").alias("freed_bytes"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "freed_records", "freed_bytes")]
    return (blocked.join(records, "topic", "left").join(freed, "topic", "left").join(sizes, "topic", "left")
            .select("topic", counts[0], "blocked_by", *counts[1:]))


OFFLOADED_TOPICS_SQL = f'''
WITH o AS (SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
l AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
s AS (SELECT DISTINCT topic, "partition", base_offset, log_bytes, index_max_ts FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m),
n AS (SELECT s.*, high_watermark, lead(base_offset) OVER (PARTITION BY s.topic, s."partition" ORDER BY base_offset) AS nx
  FROM s LEFT JOIN o USING (topic, "partition")),
d AS (SELECT *, bool_and(coalesce({NOW_MS} - index_max_ts > {RETENTION_MS} AND coalesce(nx, high_watermark) <= high_watermark
    AND NOT (nx IS NULL AND base_offset >= high_watermark), false))
  OVER (PARTITION BY topic, "partition" ORDER BY base_offset ROWS UNBOUNDED PRECEDING) AS deleted FROM n),
p AS (SELECT topic, "partition", coalesce(min(base_offset) FILTER (WHERE NOT deleted), any_value(high_watermark)) AS new_start,
  any_value(high_watermark) AS hw FROM d GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic, "partition", committed FROM (
  SELECT *, max(observed_at) OVER (PARTITION BY group_id, topic, "partition") AS m FROM group_offsets WHERE source = 'live') WHERE observed_at = m),
b AS (SELECT topic, CASE
    WHEN topic IN (SELECT topic FROM s WHERE abs({NOW_MS} - index_max_ts - {RETENTION_MS}) <= {MARGIN_MS}) THEN 'unambiguous'
    WHEN topic IN (SELECT topic FROM p WHERE new_start = hw) THEN 'not_emptied'
    WHEN topic IN (SELECT topic FROM g JOIN p USING (topic, "partition") WHERE committed >= 0 AND committed < new_start
      AND group_id <> 'grid-analytics') THEN 'acknowledged' END AS blocked_by FROM (SELECT DISTINCT topic FROM o))
SELECT topic, (SELECT count(*) FROM l JOIN o USING (topic, "partition") WHERE l.topic = b.topic AND "offset" >= log_start AND "offset" < high_watermark) AS records,
  blocked_by,
  CASE WHEN blocked_by IS NULL THEN (SELECT count(*) FROM l ASOF JOIN d ON l.topic = d.topic AND l."partition" = d."partition"
    AND l."offset" >= d.base_offset WHERE l.topic = b.topic AND d.deleted) ELSE 0 END AS freed_records,
  CASE WHEN blocked_by IS NULL THEN (SELECT coalesce(sum(log_bytes), 0)::BIGINT FROM d WHERE d.topic = b.topic AND d.deleted) ELSE 0 END AS freed_bytes
FROM b'''
