"""Retention jobs: plan, forecast, impact, gate and check a retention change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.functions.records import DAY_MS
from offsetvault.operators import archive as A
from offsetvault.operators import retention as R
from offsetvault.operators.readings import TP, reading
from offsetvault.plans.profile import NOW_MS
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

RETENTION_MS = 2_592_000_000  # 30 days
MARGIN_MS = 900_000  # 15 minutes
ACKNOWLEDGED = ["grid-analytics"]


def _plan(t: Tables, which: str, now: int, retention_ms: int) -> DataFrame:
    return R.retention_plan(reading(t.broker_segments, which), reading(t.partition_offsets, which), now, retention_ms)


def retention_plan(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS) -> DataFrame:
    return _plan(Tables(spark, folder), "earliest", now, retention_ms).select(*R.PLAN_COLUMNS)


def ambiguous_segments(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS,
                       margin_ms: int = MARGIN_MS) -> DataFrame:
    return R.ambiguous_segments(reading(Tables(spark, folder).broker_segments, "earliest"), now, retention_ms, margin_ms)


def retention_forecast(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS) -> DataFrame:
    t = Tables(spark, folder)
    return R.retention_forecast(_plan(t, "earliest", now, retention_ms), t.log_records)


def consumer_impact(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS,
                    acknowledged: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    starts = R.predicted_starts(_plan(t, "earliest", now, retention_ms))
    acks = ACKNOWLEDGED if acknowledged is None else acknowledged
    return R.consumer_impact(R.latest_live(t.group_offsets), starts, acks)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.consumer_lag(R.latest_live(t.group_offsets), reading(t.partition_offsets, "latest"))


def retention_check(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS) -> DataFrame:
    t = Tables(spark, folder)
    return R.retention_check(_plan(t, "earliest", now, retention_ms), reading(t.partition_offsets, "latest"),
                             reading(t.broker_segments, "earliest"), reading(t.broker_segments, "latest"))


def retention_stages(spark: SparkSession, folder: str, now: int = NOW_MS, stages: tuple[int, ...] = (180, 90, 30),
                     out_dir: str | None = None) -> DataFrame:
    """Plan lowering each topic's retention in stages of so many days; writes the groups that each stage newly cuts off."""
    t = Tables(spark, folder)
    limits = R.retention_limits(reading(t.broker_segments, "earliest"), reading(t.partition_offsets, "earliest"), now)
    full = F.col("backup_id").endswith("-full")
    plan, groups = R.retention_stages(limits, R.latest_live(t.group_offsets), t.archive_segments.filter(full), t.archive_ranges.filter(full),
                                      [d * DAY_MS for d in stages])
    days = F.element_at(F.array(*map(F.lit, stages)), F.col("stage") + 1).alias("stage_days")
    groups.select("topic", days, "group_id").write.mode("errorifexists").parquet(f"{out_dir or fresh_dir(spark, 'retention-stages')}/groups")
    return plan.select("topic", days, "removed_bytes", "kept_bytes", "groups_hit", "covered")


def backup_headroom(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Per partition of the latest reading: newest archived offset against the log start
    retention would leave next; behind when unarchived records would be deleted."""
    t = Tables(spark, folder)
    starts = R.predicted_starts(_plan(t, "latest", now, retention_ms))
    newest = A.manifest_rows(t.archive_segments).groupBy(*TP).agg(F.max("end_offset").alias("newest_archived"))
    parts = reading(t.partition_offsets, "latest").select(*TP)
    j = parts.join(starts.select(*TP, "predicted_log_start"), TP, "left").join(newest, TP, "left")
    behind = F.col("newest_archived").isNull() | (F.col("newest_archived") + 1 < F.col("predicted_log_start"))
    return j.select(*TP, "newest_archived", "predicted_log_start", F.coalesce(behind, F.lit(True)).alias("behind"))


def retention_preflight(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS,
                        margin_ms: int = MARGIN_MS, backup_suffix: str = "-full", out_dir: str | None = None) -> DataFrame:
    """Prove the safety net before retention is lowered; the gates are written before anything may be changed."""
    t = Tables(spark, folder)
    full = t.archive_segments.filter(F.col("backup_id").endswith(backup_suffix))
    gates = R.preflight_gates(full, t.store_objects, R.unchanged_topics(t.partition_offsets, t.broker_segments), t.log_records, now,
                              retention_ms, margin_ms)
    out = out_dir or fresh_dir(spark, "retention-preflight")
    gates.write.mode("errorifexists").parquet(f"{out}/gates")
    return spark.read.parquet(f"{out}/gates")


def change_gates(t: Tables, starts: DataFrame, now: int, retention_ms: int, margin_ms: int,
                 acknowledged: list[str] | None) -> tuple[DataFrame, DataFrame]:
    """Gates that need no archive: segments unambiguous, no partition emptied, affected consumers acknowledged.

    ``starts`` predicts each partition's log start. Returns (topic, gate, passed) and the affected consumers.
    """
    topics = reading(t.partition_offsets, "earliest").select("topic").distinct()
    amb = R.ambiguous_segments(reading(t.broker_segments, "earliest"), now, retention_ms, margin_ms)
    unamb = topics.join(amb.groupBy("topic").agg(F.count("*").alias("_n")), "topic", "left") \
        .select("topic", F.lit("unambiguous").alias("gate"), (F.coalesce("_n", F.lit(0)) == 0).alias("passed"))
    emptied = starts.groupBy("topic").agg(F.bool_and(F.col("predicted_log_start") != F.col("high_watermark")).alias("passed")) \
        .select("topic", F.lit("not_emptied").alias("gate"), "passed")
    acks = ACKNOWLEDGED if acknowledged is None else acknowledged
    impact = R.consumer_impact(R.latest_live(t.group_offsets), starts, acks)
    acked = topics.join(impact.groupBy("topic").agg(F.bool_and("acknowledged").alias("_ok")), "topic", "left") \
        .select("topic", F.lit("acknowledged").alias("gate"), F.coalesce("_ok", F.lit(True)).alias("passed"))
    return unamb.unionByName(emptied).unionByName(acked), impact


def retention_gate(spark: SparkSession, folder: str, now: int = NOW_MS, retention_ms: int = RETENTION_MS,
                   margin_ms: int = MARGIN_MS, acknowledged: list[str] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Gate a retention change per topic: covered by the full backup, unambiguous, no partition
    emptied, affected consumers acknowledged. Writes the prediction and the gates first."""
    t = Tables(spark, folder)
    offsets = reading(t.partition_offsets, "earliest")
    plan = _plan(t, "earliest", now, retention_ms)
    starts = R.predicted_starts(plan)
    topics = t.archive_topics.select("backup_id", "topic").dropDuplicates()
    full = topics.filter(F.col("backup_id").endswith("-full"))
    seg = A.manifest_rows(t.archive_segments).join(full, ["backup_id", "topic"], "left_semi")
    holes = A.manifest_continuity(seg, full, offsets)
    ranged = t.archive_ranges.dropDuplicates().join(full, ["backup_id", "topic"], "left_semi")
    parts = offsets.select(*TP)
    has_backup = parts.join(full, "topic", "left")
    covered = (has_backup.join(holes.groupBy("topic", "partition").agg(F.count("*").alias("_lost")), TP, "left")
               .join(ranged.groupBy("topic", "partition").agg(F.count("*").alias("_ranges")), TP, "left")
               .groupBy("topic").agg(F.bool_and(F.col("backup_id").isNotNull()
                                                & (F.coalesce("_lost", F.lit(0)) == 0)
                                                & (F.coalesce("_ranges", F.lit(0)) == 0)).alias("passed"))
               .select("topic", F.lit("covered").alias("gate"), "passed"))
    changes, _ = change_gates(t, starts, now, retention_ms, margin_ms, acknowledged)
    gates = covered.unionByName(changes)
    out = out_dir or fresh_dir(spark, "retention-gate")
    starts.write.mode("errorifexists").parquet(f"{out}/prediction")
    gates.write.mode("errorifexists").parquet(f"{out}/gates")
    return spark.read.parquet(f"{out}/gates")


EARLIEST_SEGMENTS_PLAN_SQL = f'''
WITH s AS (SELECT DISTINCT topic, "partition", base_offset, log_bytes, index_max_ts FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m),
o AS (SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
f AS (SELECT s.*, o.high_watermark, lead(base_offset) OVER (PARTITION BY s.topic, s."partition" ORDER BY base_offset) AS nx
  FROM s LEFT JOIN o USING (topic, "partition")),
g AS (SELECT *, coalesce(index_max_ts IS NOT NULL AND {NOW_MS} - index_max_ts > {RETENTION_MS}
     AND coalesce(nx, high_watermark) <= high_watermark AND NOT (nx IS NULL AND base_offset >= high_watermark), false) AS ok FROM f)
SELECT topic, "partition", base_offset,
  bool_and(ok) OVER (PARTITION BY topic, "partition" ORDER BY base_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS deleted
FROM g'''

RETENTION_STAGES_SQL = f'''
WITH stages AS (SELECT unnest([180, 90, 30]) AS stage_days),
s AS (SELECT DISTINCT topic, "partition", base_offset, log_bytes, index_max_ts FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m),
o AS (SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
f AS (SELECT s.*, log_start, high_watermark, lead(base_offset) OVER (PARTITION BY s.topic, s."partition" ORDER BY base_offset) AS nx
  FROM s LEFT JOIN o USING (topic, "partition")),
g AS (SELECT *, coalesce({NOW_MS} - index_max_ts > stage_days * 86400000::BIGINT AND coalesce(nx, high_watermark) <= high_watermark
  AND NOT (nx IS NULL AND base_offset >= high_watermark), false) AS ok FROM f, stages),
d AS (SELECT *, bool_and(ok) OVER (PARTITION BY stage_days, topic, "partition" ORDER BY base_offset ROWS UNBOUNDED PRECEDING) AS deleted FROM g),
p AS (SELECT stage_days, topic, "partition", any_value(log_start) AS log_start, bool_or(deleted) AS any_deleted,
  coalesce(min(base_offset) FILTER (WHERE NOT deleted), any_value(high_watermark)) AS new_start,
  coalesce(sum(log_bytes) FILTER (WHERE deleted), 0) AS gone, coalesce(sum(log_bytes) FILTER (WHERE NOT deleted), 0) AS kept FROM d GROUP BY ALL),
a AS (SELECT topic, "partition", min(start_offset) AS lo, max(end_offset) AS hi FROM archive_segments WHERE backup_id LIKE '%-full' GROUP BY ALL),
c AS (SELECT p.*, NOT any_deleted OR coalesce(lo <= log_start AND hi >= new_start - 1, false) AND NOT EXISTS (SELECT 1 FROM archive_ranges r
  WHERE r.kind = 'gap' AND r.backup_id LIKE '%-full' AND r.topic = p.topic AND r."partition" = p."partition") AS safe FROM p LEFT JOIN a USING (topic, "partition")),
t AS (SELECT topic, stage_days, sum(gone) AS gone, sum(kept) AS kept, bool_and(safe) AS covered FROM c GROUP BY ALL),
h AS (SELECT topic, group_id, max(stage_days) AS stage_days FROM (
  SELECT DISTINCT group_id, topic, "partition", committed FROM (
    SELECT *, max(observed_at) OVER (PARTITION BY group_id, topic, "partition") AS m FROM group_offsets WHERE source = 'live') WHERE observed_at = m)
  JOIN p USING (topic, "partition") WHERE committed >= 0 AND committed < new_start GROUP BY topic, group_id)
SELECT topic, stage_days, (gone - coalesce(lag(gone) OVER (PARTITION BY topic ORDER BY stage_days DESC), 0))::BIGINT AS removed_bytes,
  kept::BIGINT AS kept_bytes, (SELECT count(*) FROM h WHERE h.topic = t.topic AND h.stage_days = t.stage_days) AS groups_hit, covered
FROM t'''

AMBIGUOUS_SEGMENTS_SQL = f'''
WITH s AS (SELECT DISTINCT topic, "partition", base_offset, index_max_ts FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m),
a AS (SELECT *, index_max_ts + {RETENTION_MS} + {MARGIN_MS} - {NOW_MS} AS wait_ms FROM s
  WHERE index_max_ts IS NOT NULL AND abs({NOW_MS} - index_max_ts - {RETENTION_MS}) <= {MARGIN_MS})
SELECT topic, "partition", base_offset, wait_ms, max(wait_ms) OVER (PARTITION BY topic) AS max_wait_ms FROM a'''

LIVE_LATEST = '''SELECT DISTINCT group_id, topic, "partition", committed FROM (
  SELECT *, max(observed_at) OVER (PARTITION BY group_id, topic, "partition") AS m FROM group_offsets WHERE source = 'live')
  WHERE observed_at = m'''

CONSUMER_LAG_SQL = f'''
WITH o AS (SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, max(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m)
SELECT g.group_id, g.topic, g."partition", g.committed,
  CASE WHEN committed >= 0 THEN high_watermark - committed END AS lag,
  committed >= 0 AND committed < log_start AS out_of_range, committed < 0 AS no_commit
FROM ({LIVE_LATEST}) g JOIN o USING (topic, "partition")'''

CONSUMER_IMPACT_SQL = f'''
WITH p AS ({EARLIEST_SEGMENTS_PLAN_SQL}),
o AS (SELECT DISTINCT topic, "partition", high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
st AS (SELECT topic, "partition", coalesce(min(base_offset) FILTER (WHERE NOT deleted), any_value(high_watermark)) AS pls
  FROM p JOIN o USING (topic, "partition") GROUP BY ALL)
SELECT group_id, topic, "partition", committed, pls AS predicted_log_start, pls - committed AS records_lost,
  group_id IN ('grid-analytics') AS acknowledged
FROM ({LIVE_LATEST}) JOIN st USING (topic, "partition") WHERE committed >= 0 AND committed < pls'''


def compare_group_snapshot(spark: SparkSession, folder: str, required: str = ACKNOWLEDGED[0],
                           out_dir: str | None = None) -> DataFrame:
    """Snapshot against live offsets; writes the gate that the required group was snapshotted."""
    g = Tables(spark, folder).group_offsets
    out = out_dir or fresh_dir(spark, "groups")
    R.required_group_gate(g, required).write.mode("errorifexists").parquet(f"{out}/gates")
    return R.compare_group_snapshot(g)


GROUP_SNAPSHOT_DIFF_SQL = '''
WITH s AS (SELECT DISTINCT group_id, topic, "partition", committed AS snapshot_offset FROM group_offsets
  WHERE source = 'snapshot' AND committed >= 0),
l AS (SELECT DISTINCT group_id, topic, "partition", committed AS live_offset FROM group_offsets
  WHERE source = 'live' AND committed >= 0 AND observed_at = (SELECT max(observed_at) FROM group_offsets WHERE source = 'live'))
SELECT coalesce(s.group_id, l.group_id) AS group_id, coalesce(s.topic, l.topic) AS topic,
  coalesce(s."partition", l."partition") AS "partition", snapshot_offset, live_offset
FROM s FULL JOIN l ON s.group_id = l.group_id AND s.topic = l.topic AND s."partition" = l."partition"
WHERE snapshot_offset IS DISTINCT FROM live_offset'''


def _plan_detail_sql(which: str) -> str:
    fn = "min" if which == "earliest" else "max"
    return f'''
WITH s AS (SELECT DISTINCT topic, "partition", base_offset, log_bytes, index_max_ts FROM (
  SELECT *, {fn}(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m),
o AS (SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, {fn}(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
f AS (SELECT s.*, o.log_start, o.high_watermark, lead(base_offset) OVER (PARTITION BY s.topic, s."partition" ORDER BY base_offset) AS nx
  FROM s LEFT JOIN o USING (topic, "partition")),
g AS (SELECT *, coalesce(nx, high_watermark) AS next_base, coalesce(index_max_ts IS NOT NULL AND {NOW_MS} - index_max_ts > {RETENTION_MS}
     AND coalesce(nx, high_watermark) <= high_watermark AND NOT (nx IS NULL AND base_offset >= high_watermark), false) AS ok FROM f)
SELECT *, bool_and(ok) OVER (PARTITION BY topic, "partition" ORDER BY base_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS deleted
FROM g'''


PLAN_DETAIL_EARLIEST_SQL = _plan_detail_sql("earliest")
PLAN_DETAIL_LATEST_SQL = _plan_detail_sql("latest")


def _starts_sql(plan: str) -> str:
    return f'''SELECT topic, "partition", coalesce(min(base_offset) FILTER (WHERE NOT deleted), any_value(high_watermark)) AS pls,
  any_value(high_watermark) AS hw FROM ({plan}) GROUP BY ALL'''


RETENTION_FORECAST_SQL = f'''
WITH p AS ({PLAN_DETAIL_EARLIEST_SQL}),
b AS (SELECT topic, "partition", min(base_offset) AS fb, min(base_offset) FILTER (WHERE NOT deleted) AS k0,
  max(next_base) FILTER (WHERE NOT deleted) AS k1, count(*) FILTER (WHERE deleted) AS ds, count(*) FILTER (WHERE NOT deleted) AS ks,
  coalesce(sum(log_bytes) FILTER (WHERE deleted), 0) AS db, max(index_max_ts) FILTER (WHERE deleted) AS nd,
  coalesce(min(base_offset) FILTER (WHERE NOT deleted), any_value(high_watermark)) AS pls FROM p GROUP BY ALL),
c AS (SELECT b.topic, b."partition", count(*) FILTER (WHERE l."offset" >= fb AND l."offset" < pls) AS dr,
  count(*) FILTER (WHERE l."offset" >= k0 AND l."offset" < k1) AS kh
  FROM b JOIN (SELECT DISTINCT topic, "partition", "offset" FROM log_records) l USING (topic, "partition") GROUP BY ALL),
per AS (SELECT topic, "partition", pls AS new_log_start, ds AS deleted_segments, ks AS kept_segments, db::BIGINT AS deleted_bytes,
  coalesce(dr, 0) AS deleted_records, nd AS newest_deleted_ts, coalesce(kh, 0) = 0 AS emptied FROM b LEFT JOIN c USING (topic, "partition"))
SELECT * FROM per
UNION ALL
SELECT topic, NULL, NULL, sum(deleted_segments)::BIGINT, sum(kept_segments)::BIGINT, sum(deleted_bytes)::BIGINT,
  sum(deleted_records)::BIGINT, max(newest_deleted_ts), bool_and(emptied) FROM per GROUP BY topic'''

RETENTION_OUTCOME_SQL = f'''
WITH p AS ({PLAN_DETAIL_EARLIEST_SQL}),
st AS ({_starts_sql(PLAN_DETAIL_EARLIEST_SQL)}),
pr AS (SELECT topic, "partition", coalesce(sum(log_bytes) FILTER (WHERE deleted), 0) AS pb,
  list_sort(list(base_offset) FILTER (WHERE NOT deleted)) AS surv FROM p GROUP BY ALL),
s AS (SELECT DISTINCT * FROM broker_segments),
s0 AS (SELECT * FROM s WHERE observed_at = (SELECT min(observed_at) FROM s x WHERE x.topic = s.topic AND x."partition" = s."partition")),
s1 AS (SELECT * FROM s WHERE observed_at = (SELECT max(observed_at) FROM s x WHERE x.topic = s.topic AND x."partition" = s."partition")),
o1 AS (SELECT DISTINCT topic, "partition", log_start FROM (
  SELECT *, max(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m),
gone AS (SELECT topic, "partition", sum(log_bytes) AS ob FROM s0 WHERE NOT EXISTS (
  SELECT 1 FROM s1 WHERE s1.topic = s0.topic AND s1."partition" = s0."partition" AND s1.base_offset = s0.base_offset) GROUP BY ALL),
kept AS (SELECT topic, "partition", list_sort(list(DISTINCT base_offset)) AS after FROM s1 GROUP BY ALL)
SELECT st.topic, st."partition", pls AS predicted_log_start, o1.log_start AS observed_log_start, pb::BIGINT AS predicted_bytes,
  coalesce(ob, 0)::BIGINT AS observed_bytes,
  coalesce(pls = o1.log_start, false) AND pb = coalesce(ob, 0) AND coalesce(after, []) = coalesce(surv, []) AS matches
FROM st JOIN pr USING (topic, "partition") LEFT JOIN o1 USING (topic, "partition") LEFT JOIN gone USING (topic, "partition")
LEFT JOIN kept USING (topic, "partition")'''

HEADROOM_SQL = f'''
WITH st AS ({_starts_sql(PLAN_DETAIL_LATEST_SQL)}),
n AS (SELECT topic, "partition", max(end_offset) AS na FROM (SELECT DISTINCT * FROM archive_segments) GROUP BY ALL),
parts AS (SELECT DISTINCT topic, "partition" FROM (
  SELECT *, max(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m)
SELECT parts.topic, parts."partition", na AS newest_archived, pls AS predicted_log_start,
  coalesce(na IS NULL OR na + 1 < pls, true) AS behind
FROM parts LEFT JOIN st USING (topic, "partition") LEFT JOIN n USING (topic, "partition")'''

PREFLIGHT_GATES_SQL = f'''
WITH s AS (SELECT DISTINCT * FROM archive_segments WHERE backup_id LIKE '%-full'), t AS (SELECT DISTINCT backup_id, topic FROM s),
o AS (SELECT DISTINCT * FROM store_objects),
w AS (SELECT topic, "partition", log_start, high_watermark, observed_at FROM partition_offsets),
b AS (SELECT topic, "partition", base_offset, log_bytes, observed_at FROM broker_segments)
SELECT backup_id, topic, 'anchor_intact' AS gate, EXISTS (SELECT 1 FROM o p JOIN o r USING (object_key, sha256, size_bytes)
  WHERE object_key = backup_id || '/manifest.json' AND p.bucket = 'primary' AND r.bucket = 'replica') AS passed FROM t
UNION ALL SELECT backup_id, topic, 'sealed_copy', bool_and(coalesce(lower(s.sha256) = lower(r.sha256) AND lock_mode = 'COMPLIANCE'
  AND epoch_ms(retain_until) > {NOW_MS} AND (compressed_size IS NULL OR compressed_size = size_bytes), false))
  FROM s LEFT JOIN (SELECT * FROM o WHERE bucket = 'replica') r USING (object_key) GROUP BY ALL
UNION ALL SELECT backup_id, topic, 'unchanged', topic IN (SELECT topic FROM w) AND topic NOT IN (
    SELECT topic FROM (SELECT DISTINCT * FROM w WHERE observed_at IN ((SELECT min(observed_at) FROM w), (SELECT max(observed_at) FROM w)))
    GROUP BY topic, "partition", log_start, high_watermark HAVING count(*) < 2)
  AND topic NOT IN (
    SELECT topic FROM (SELECT DISTINCT * FROM b WHERE observed_at IN ((SELECT min(observed_at) FROM b), (SELECT max(observed_at) FROM b)))
    GROUP BY topic, "partition", base_offset, log_bytes HAVING count(*) < 2) FROM t
UNION ALL SELECT backup_id, topic, 'newest_survives', coalesce((SELECT max(ts_ms) FROM log_records l WHERE l.topic = t.topic AND ts_ms <= {NOW_MS})
  > {NOW_MS - RETENTION_MS + MARGIN_MS}, false) FROM t'''
