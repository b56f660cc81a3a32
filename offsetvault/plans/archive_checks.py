"""Jobs over archive manifests and the object store listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import archive as A
from offsetvault.operators import repair as RP
from offsetvault.operators import verify as V
from offsetvault.operators.fingerprint import day_digests
from offsetvault.operators.readings import in_range, reading
from offsetvault.plans.profile import NOW_MS, SINCE_MS
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables


def manifest_continuity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.manifest_continuity(t.archive_segments, t.archive_topics, reading(t.partition_offsets, "earliest"))


def archive_covers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.archive_covers(t.archive_segments, t.archive_ranges, reading(t.partition_offsets, "earliest"),
                            reading(t.partition_offsets, "latest"))


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.archive_coverage(t.archive_segments, t.archive_ranges)


def manifest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.manifest_summary(Tables(spark, folder).archive_segments)


def verify_objects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.verify_objects(t.archive_segments, t.store_objects)


def validate_archive(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.validate_archive(t.archive_segments, t.archive_ranges, t.store_objects, t.archive_topics)


def repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each damaged or missing part of every archive can be recovered from."""
    t = Tables(spark, folder)
    return RP.repair_plan(t.archive_segments, t.archive_ranges, t.store_objects, reading(t.partition_offsets, "latest"))


def replica_copy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What sealing has to copy: the objects of full backups that each replica still lacks."""
    t = Tables(spark, folder)
    return A.replica_copy_plans(t.store_objects, t.replica_objects)


REPLICA_COPY_PLAN_SQL = """
WITH held AS (SELECT bucket, object_key FROM store_objects WHERE bucket = 'replica' UNION SELECT bucket, object_key FROM replica_objects),
replicas AS (SELECT 'replica' AS replica UNION SELECT bucket FROM replica_objects WHERE bucket IS NOT NULL)
SELECT DISTINCT ON (replica, object_key) replica, split_part(object_key, '/', 1) AS backup_id, object_key, size_bytes, sha256
FROM store_objects o, replicas r
WHERE o.bucket = 'primary' AND split_part(object_key, '/', 1) LIKE '%-full'
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.bucket = r.replica AND h.object_key = o.object_key)"""


def seal_check(spark: SparkSession, folder: str, now: int = NOW_MS, out_dir: str | None = None) -> DataFrame:
    """Replica check of the full backups; writes the copy plan (objects the replica lacks) and the gate."""
    t = Tables(spark, folder)
    rows = A.seal_check(t.store_objects, now)
    out = out_dir or fresh_dir(spark, "seal")
    A.replica_copy_plan(t.store_objects).write.mode("errorifexists").parquet(f"{out}/copy_plan")
    rows.write.mode("errorifexists").parquet(f"{out}/objects")
    written = spark.read.parquet(f"{out}/objects")
    (written.agg(F.count("*").alias("objects"), F.count_if("locked").alias("locked"))
     .select(F.lit("seal").alias("phase"), F.lit("replica_locked").alias("name"),
             ((F.col("objects") > 0) & (F.col("objects") == F.col("locked"))).alias("passed"),
             F.format_string("%d of %d objects locked", "locked", "objects").alias("detail"))
     .write.mode("errorifexists").parquet(f"{out}/gates"))
    return written


def checksum_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.checksum_inventory(Tables(spark, folder).store_objects)


def lock_coverage(spark: SparkSession, folder: str, now: int = NOW_MS) -> DataFrame:
    return A.lock_coverage(Tables(spark, folder).store_objects, now)


def archive_cost(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_cost(Tables(spark, folder).archive_segments)


def captured_settings(spark: SparkSession, folder: str) -> DataFrame:
    return A.captured_settings(Tables(spark, folder).archive_topics)


def archive_prune_age(spark: SparkSession, folder: str, cutoff: int = SINCE_MS, keep_segments: int = 3,
                      out_dir: str | None = None, pruned_at_ms: int = NOW_MS) -> DataFrame:
    """Plan and apply an age-based prune: writes the rewritten manifest first, then the pruned
    ranges (with cutoff and time), then the list of objects the store may delete; returns the
    merged ranges. Objects themselves are deleted by the store, after the manifest."""
    t = Tables(spark, folder)
    out = out_dir or fresh_dir(spark, "prune")
    t.archive_segments.transform(lambda s: A.age_prune_plan(s, cutoff, keep_segments)).write.parquet(f"{out}/dropped")
    dropped = spark.read.parquet(f"{out}/dropped")
    kept, ranges = A.apply_prune(t.archive_segments, dropped, cutoff, pruned_at_ms)
    kept.write.parquet(f"{out}/manifest")
    ranges.write.parquet(f"{out}/pruned_ranges")
    added = spark.read.parquet(f"{out}/pruned_ranges")
    t.archive_ranges.dropDuplicates().unionByName(added).write.parquet(f"{out}/archive_ranges")
    dropped.select("backup_id", "object_key").write.parquet(f"{out}/objects_to_delete")
    return added.select(*A.BK, "start_offset", "end_offset", "segments", "bytes")


def archive_prune_size(spark: SparkSession, folder: str, keep_segments: int = 3) -> DataFrame:
    plan = A.size_prune_plan(Tables(spark, folder).archive_segments, keep_segments)
    return plan.select("backup_id", "object_key", "compressed_size")


def apply_archive_prune(spark: SparkSession, folder: str, keep_segments: int = 3, out_dir: str | None = None,
                        execute: bool = False, pruned_at_ms: int = NOW_MS) -> DataFrame:
    """The archive after a prune by size: segments kept, ranges pruned, and primary objects left to delete.

    Only plans, unless ``execute``: then it publishes the rewritten manifest, then the ranges with reason,
    cutoff and time, and last the list of objects that the store may delete. Replicas stay as they are.
    """
    t = Tables(spark, folder)
    dropped = A.size_prune_plan(t.archive_segments, keep_segments)
    newest = dropped.groupBy(*A.BK).agg(F.max("end_timestamp").alias("cutoff_timestamp"))
    kept, pruned = A.apply_prune(t.archive_segments, dropped, 0, pruned_at_ms, "size")
    ranges = t.archive_ranges.dropDuplicates().unionByName(pruned.drop("cutoff_timestamp").join(newest, A.BK))
    deletable = dropped.join(A.primary_objects(t.store_objects).select("object_key", "size_bytes"), "object_key")
    if execute:
        out = out_dir or fresh_dir(spark, "prune")
        kept.write.mode("errorifexists").parquet(f"{out}/manifest")
        ranges.write.mode("errorifexists").parquet(f"{out}/archive_ranges")
        deletable.select("backup_id", "object_key").write.mode("errorifexists").parquet(f"{out}/objects_to_delete")

    def items(df: DataFrame, kind: Column, size: str, key: Column, count: Column) -> DataFrame:
        return df.select(*A.BK, kind.alias("kind"), "start_offset", "end_offset", key.alias("object_key"),
                         count.cast("long").alias("segments"), F.col(size).cast("long").alias("bytes"))

    key, one = F.col("object_key"), F.lit(1)
    return (items(kept, F.lit("segment"), "compressed_size", key, one)
            .unionByName(items(ranges, F.col("kind"), "bytes", F.lit(None).cast("string"), F.col("segments")))
            .unionByName(items(deletable, F.lit("delete"), "size_bytes", key, one)))


def verify_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return V.verify_segments(t.log_records, t.archive_segments)


def full_backups(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("backup_id").endswith("-full"))


def window_hazards(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hazard records of the full backups; also writes the inexact-segment list."""
    t = Tables(spark, folder)
    seg = full_backups(t.archive_segments)
    out = out_dir or fresh_dir(spark, "hazards")
    V.window_hazards(t.log_records, seg).write.mode("errorifexists").parquet(f"{out}/hazards")
    V.inexact_segments(t.log_records, seg).write.mode("errorifexists").parquet(f"{out}/inexact_segments")
    return spark.read.parquet(f"{out}/hazards")


def inexact_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return V.inexact_segments(t.log_records, t.archive_segments)


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    baseline = day_digests(in_range(t.log_records, reading(t.partition_offsets, "earliest")))
    archived = V.archived_day_digests(t.log_records, t.archive_segments)
    return V.reconcile_archive(baseline, archived, t.archive_segments)


SEGMENTS = 'SELECT DISTINCT * FROM archive_segments'

MANIFEST_TOTALS_SQL = f'''
SELECT backup_id, topic, count(*) AS segments, sum(record_count)::BIGINT AS records,
  sum(uncompressed_size)::BIGINT AS uncompressed, sum(compressed_size)::BIGINT AS compressed,
  round_even(sum(uncompressed_size) / greatest(coalesce(sum(compressed_size), 0), 1), 3) AS ratio
FROM ({SEGMENTS}) GROUP BY ALL'''

OBJECT_STATUS_SQL = f'''
WITH p AS (SELECT DISTINCT object_key, sha256 AS osha, size_bytes FROM store_objects WHERE bucket = 'primary')
SELECT s.backup_id, s.object_key, CASE WHEN p.object_key IS NULL THEN 'missing' WHEN s.sha256 IS NULL THEN 'no_hash'
  WHEN lower(s.sha256) <> lower(p.osha) THEN 'hash_mismatch'
  WHEN s.compressed_size IS NOT NULL AND s.compressed_size <> p.size_bytes THEN 'size_mismatch' ELSE 'ok' END AS status
FROM ({SEGMENTS}) s LEFT JOIN p USING (object_key)'''

ARCHIVE_VALIDATION_SQL = f'''
WITH p AS (SELECT DISTINCT object_key, sha256 AS osha FROM store_objects WHERE bucket = 'primary'),
c AS (SELECT backup_id, count(*) AS segments, count(*) FILTER (WHERE osha IS NULL) AS missing,
  count(*) FILTER (WHERE osha IS NOT NULL AND (sha256 IS NULL OR lower(sha256) <> lower(osha))) AS corrupt,
  sum(record_count) AS records FROM ({SEGMENTS}) s LEFT JOIN p USING (object_key) GROUP BY ALL),
r AS (SELECT backup_id, count(*) FILTER (WHERE kind = 'gap') AS gaps, count(*) FILTER (WHERE kind = 'pruned') AS pruned
  FROM (SELECT DISTINCT * FROM archive_ranges) GROUP BY ALL),
bt AS (SELECT DISTINCT backup_id, topic FROM archive_topics),
mt AS (SELECT backup_id, count(*) AS missing_topics FROM bt
  WHERE NOT EXISTS (SELECT 1 FROM archive_segments s WHERE s.backup_id = bt.backup_id AND s.topic = bt.topic) GROUP BY ALL),
a AS (SELECT b.backup_id, coalesce(segments, 0) AS segments, coalesce(missing, 0) AS missing, coalesce(corrupt, 0) AS corrupt,
  coalesce(records, 0)::BIGINT AS records, coalesce(gaps, 0) AS gaps, coalesce(pruned, 0) AS pruned,
  coalesce(missing_topics, 0) AS missing_topics
  FROM (SELECT DISTINCT backup_id FROM bt) b LEFT JOIN c USING (backup_id) LEFT JOIN r USING (backup_id) LEFT JOIN mt USING (backup_id))
SELECT backup_id, segments, segments - missing - corrupt AS valid, missing, corrupt, records, gaps, pruned, missing_topics,
  CASE WHEN missing + corrupt + missing_topics > 0 THEN 'invalid' WHEN gaps > 0 THEN 'incomplete' ELSE 'valid' END AS status,
  missing = 0 AND corrupt = 0 AND gaps = 0 AND missing_topics = 0 AND pruned = 0 AS strict_ok
FROM a'''

REPLICA_SEAL_SQL = f'''
WITH p AS (SELECT DISTINCT * FROM store_objects WHERE bucket = 'primary' AND split_part(object_key, '/', 1) LIKE '%-full'),
r AS (SELECT DISTINCT * FROM store_objects WHERE bucket = 'replica')
SELECT split_part(p.object_key, '/', 1) AS backup_id, p.object_key, r.object_key IS NOT NULL AS in_replica,
  coalesce(r.sha256 = p.sha256 AND r.size_bytes = p.size_bytes, false) AS same_content,
  coalesce(r.lock_mode = 'COMPLIANCE' AND epoch_ms(r.retain_until) > {NOW_MS}, false) AS locked
FROM p LEFT JOIN r USING (object_key)'''

REPLICA_INVENTORY_CHANGES_SQL = '''
WITH a AS (SELECT DISTINCT object_key, sha256, size_bytes FROM store_objects WHERE bucket = 'primary' AND split_part(object_key, '/', 1) LIKE '%-full'),
c AS (SELECT DISTINCT object_key, sha256, size_bytes FROM store_objects WHERE bucket = 'replica')
SELECT coalesce(a.object_key, c.object_key) AS object_key,
  CASE WHEN c.object_key IS NULL THEN 'removed' WHEN a.object_key IS NULL THEN 'added' ELSE 'changed' END AS change
FROM a FULL JOIN c USING (object_key)
WHERE a.object_key IS NULL OR c.object_key IS NULL OR a.sha256 IS DISTINCT FROM c.sha256 OR a.size_bytes IS DISTINCT FROM c.size_bytes'''

REPLICA_LOCKS_SQL = f'''
SELECT 'replica' AS bucket, count(*) AS objects,
  count(*) FILTER (WHERE lock_mode = 'COMPLIANCE' AND epoch_ms(retain_until) > {NOW_MS}) AS locked,
  count(*) - count(*) FILTER (WHERE lock_mode = 'COMPLIANCE' AND epoch_ms(retain_until) > {NOW_MS}) AS unlocked,
  count(*) > 0 AND count(*) FILTER (WHERE lock_mode = 'COMPLIANCE' AND epoch_ms(retain_until) > {NOW_MS}) = count(*) AS passed
FROM (SELECT DISTINCT * FROM store_objects WHERE bucket = 'replica')'''

TIER_COST_SQL = f'''
WITH s AS (SELECT backup_id, count(*) AS objects, coalesce(sum(compressed_size), 0) / 1073741824.0 AS g FROM ({SEGMENTS}) GROUP BY ALL),
p(tier, store, wr, rd, retrieval, min_days) AS (VALUES ('hot', 0.0208, 0.05, 0.004, 0.0, 0), ('cool', 0.0152, 0.10, 0.01, 0.01, 30),
  ('cold', 0.0036, 0.18, 0.10, 0.03, 90), ('archive', 0.00099, 0.10, 5.00, 0.02, 180))
SELECT backup_id, tier, objects, g::DOUBLE AS stored_gib, (CASE WHEN tier = 'hot' THEN 0 ELSE objects * wr / 1e4 END)::DOUBLE AS tiering,
  (g * store)::DOUBLE AS monthly, (g * store * min_days / 30)::DOUBLE AS minimum, (objects * rd / 1e4 + g * retrieval)::DOUBLE AS read_back
FROM s CROSS JOIN p'''

SEGMENT_CONTENT_CHECK_SQL = f'''
WITH l AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
s AS ({SEGMENTS}),
h AS (SELECT s.object_key, count(l."offset") AS n, min(l."offset") AS lo, max(l."offset") AS hi
  FROM s LEFT JOIN l ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset GROUP BY ALL)
SELECT object_key, n AS rows_read, n = record_count AS count_ok, coalesce(lo = start_offset AND hi = end_offset, false) AS bounds_ok,
  coalesce(start_offset = lag(end_offset) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset) + 1, true) AS contiguous
FROM s JOIN h USING (object_key)'''

HAZARD_RECORDS_SQL = f'''
WITH l AS (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records),
s AS (SELECT * FROM ({SEGMENTS}) WHERE backup_id LIKE '%-full')
SELECT s.backup_id, l.topic, l."partition", l."offset", l.ts_ms, s.start_timestamp AS segment_start_ts, s.end_timestamp AS segment_end_ts
FROM s JOIN l ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset
WHERE l.ts_ms < s.start_timestamp OR l.ts_ms > s.end_timestamp'''

INEXACT_BOUNDS_SQL = f'''
WITH l AS (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records),
a AS (SELECT s.object_key, min(ts_ms) AS min_ts, max(ts_ms) AS max_ts,
  count(*) FILTER (WHERE ts_ms < start_timestamp OR ts_ms > end_timestamp) AS outside,
  any_value(start_timestamp) AS st, any_value(end_timestamp) AS et
  FROM ({SEGMENTS}) s JOIN l ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset GROUP BY ALL)
SELECT object_key, min_ts, max_ts, outside, st > et AS inverted FROM a WHERE min_ts <> st OR max_ts <> et'''


def verify_backup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hash-only verification of every backup; writes per-partition coverage and the gates."""
    t = Tables(spark, folder)
    offsets = reading(t.partition_offsets, "earliest")
    coverage = A.backup_coverage(t.log_records, t.archive_segments, t.archive_ranges, t.archive_topics, offsets)
    out = out_dir or fresh_dir(spark, "verify-backup")
    coverage.write.mode("errorifexists").parquet(f"{out}/coverage")
    cov = spark.read.parquet(f"{out}/coverage")
    gates = A.backup_gates(cov, t.archive_segments, t.store_objects, t.archive_topics, offsets, t.group_offsets)
    gates.write.mode("errorifexists").parquet(f"{out}/gates")
    return spark.read.parquet(f"{out}/gates")


def manifest_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.manifest_documents(t.archive_topics, t.archive_segments, t.archive_ranges)

EARLIEST = '''SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m'''
LATEST = EARLIEST.replace("min(observed_at)", "max(observed_at)")

ARCHIVE_SPAN_SQL = f'''
WITH s AS (SELECT backup_id, topic, "partition", min(start_offset) AS af, max(end_offset) AS ato FROM ({SEGMENTS}) GROUP BY ALL),
g AS (SELECT backup_id, topic, "partition", count(*) AS gr FROM (SELECT DISTINCT * FROM archive_ranges) WHERE kind = 'gap' GROUP BY ALL),
e AS ({EARLIEST}), l AS ({LATEST})
SELECT s.backup_id, s.topic, s."partition", af AS archived_from, ato AS archived_to, coalesce(gr, 0) AS gap_rows,
  coalesce(af <= e.log_start AND ato >= e.high_watermark - 1 AND coalesce(gr, 0) = 0, false) AS live_covered,
  coalesce(coalesce(l.log_start, e.log_start) <= e.log_start OR (af <= e.log_start AND coalesce(gr, 0) = 0), false) AS deleted_covered
FROM s LEFT JOIN e USING (topic, "partition") LEFT JOIN l USING (topic, "partition") LEFT JOIN g USING (backup_id, topic, "partition")'''

COVERAGE_ROLLUP_SQL = f'''
WITH s AS ({SEGMENTS}), r AS (SELECT DISTINCT * FROM archive_ranges),
k AS (SELECT backup_id, topic, "partition" FROM s UNION SELECT backup_id, topic, "partition" FROM r),
f AS (SELECT backup_id, topic, "partition", min(start_offset) AS fo, max(end_offset) AS lo, min(start_timestamp) AS ft,
  max(end_timestamp) AS lt, count(*) AS n, sum(record_count) AS rc, sum(compressed_size) AS c FROM s GROUP BY ALL),
kd AS (SELECT backup_id, topic, "partition", count(*) FILTER (WHERE kind = 'gap') AS gaps, count(*) FILTER (WHERE kind = 'pruned') AS pruned FROM r GROUP BY ALL),
per AS (SELECT k.backup_id, k.topic, k."partition", fo AS first_offset, lo AS last_offset, ft AS first_ts, lt AS last_ts,
  coalesce(n, 0) AS segments, rc::BIGINT AS records, c::BIGINT AS compressed, coalesce(gaps, 0) AS gaps, coalesce(pruned, 0) AS pruned
  FROM k LEFT JOIN f USING (backup_id, topic, "partition") LEFT JOIN kd USING (backup_id, topic, "partition")),
ft AS (SELECT backup_id, min(start_offset) AS fo, max(end_offset) AS lo, min(start_timestamp) AS ft, max(end_timestamp) AS lt,
  count(*) AS n, sum(record_count) AS rc, sum(compressed_size) AS c FROM s GROUP BY ALL),
kt AS (SELECT backup_id, sum(gaps) AS gaps, sum(pruned) AS pruned FROM kd GROUP BY ALL)
SELECT * FROM per
UNION ALL
SELECT b.backup_id, NULL, NULL, fo, lo, ft, lt, coalesce(n, 0), rc::BIGINT, c::BIGINT, coalesce(gaps, 0)::BIGINT, coalesce(pruned, 0)::BIGINT
FROM (SELECT DISTINCT backup_id FROM k) b LEFT JOIN ft USING (backup_id) LEFT JOIN kt USING (backup_id)'''

UNCOVERED_RANGES_SQL = f'''
WITH s AS ({SEGMENTS}),
e AS (SELECT t.backup_id, o.topic, o."partition", o.log_start AS lo, o.high_watermark - 1 AS hi
  FROM (SELECT DISTINCT backup_id, topic FROM archive_topics) t JOIN ({EARLIEST}) o USING (topic)),
sp AS (SELECT backup_id, topic, "partition", min(start_offset) AS f, max(end_offset) AS l FROM s GROUP BY ALL),
inner_gaps AS (SELECT backup_id, topic, "partition", pe + 1 AS start_offset, start_offset - 1 AS end_offset FROM (
  SELECT *, max(end_offset) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset, end_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM s) WHERE start_offset > pe + 1)
SELECT * FROM (
  SELECT e.backup_id, e.topic, e."partition", lo AS start_offset, hi AS end_offset FROM e LEFT JOIN sp USING (backup_id, topic, "partition")
    WHERE f IS NULL AND hi >= lo
  UNION ALL SELECT e.backup_id, e.topic, e."partition", lo, least(f - 1, hi) FROM e JOIN sp USING (backup_id, topic, "partition") WHERE f > lo
  UNION ALL SELECT i.* FROM inner_gaps i JOIN e USING (backup_id, topic, "partition")
  UNION ALL SELECT e.backup_id, e.topic, e."partition", greatest(l + 1, lo), hi FROM e JOIN sp USING (backup_id, topic, "partition") WHERE l < hi)
WHERE end_offset >= start_offset'''

AGE_PRUNE_RANGES_SQL = f'''
WITH s AS (SELECT *, coalesce(epoch_ms(uploaded_at), end_timestamp) AS age,
  row_number() OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset DESC) AS newest FROM ({SEGMENTS})),
d AS (SELECT * FROM (SELECT *, bool_and(coalesce(age < {SINCE_MS} AND newest > 3, false)) OVER (
  PARTITION BY backup_id, topic, "partition" ORDER BY start_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dropped FROM s) WHERE dropped),
d2 AS (SELECT *, CASE WHEN start_offset = lag(end_offset) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset) + 1
  THEN 0 ELSE 1 END AS fresh FROM d),
i AS (SELECT *, sum(fresh) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset) AS island FROM d2)
SELECT backup_id, topic, "partition", min(start_offset) AS start_offset, max(end_offset) AS end_offset, count(*) AS segments,
  sum(coalesce(compressed_size, 0))::BIGINT AS bytes FROM i GROUP BY backup_id, topic, "partition", island'''

SIZE_PRUNE_SQL = f'''
WITH s AS (SELECT *, coalesce(compressed_size, 0) AS sz,
  max(end_timestamp) OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS age,
  row_number() OVER (PARTITION BY backup_id, topic, "partition" ORDER BY start_offset DESC) AS newest FROM ({SEGMENTS})),
t AS (SELECT backup_id, sum(sz) AS total FROM s GROUP BY ALL),
c AS (SELECT s.*, total, coalesce(sum(sz) OVER (PARTITION BY s.backup_id ORDER BY age, "partition", start_offset, topic
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM s JOIN t USING (backup_id) WHERE newest > 3)
SELECT backup_id, object_key, compressed_size FROM c WHERE total - before > total / 2'''


def _reconcile_sql() -> str:
    from offsetvault.plans.baseline import DAY_FINGERPRINTS_SQL, day_buckets_sql

    arch_src = f'''SELECT DISTINCT s.backup_id, l.* FROM (SELECT DISTINCT * FROM log_records) l JOIN ({SEGMENTS}) s
      ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset'''
    arch = day_buckets_sql(arch_src, keys='backup_id, topic, "partition"')
    return f'''
WITH base AS ({DAY_FINGERPRINTS_SQL}),
st AS (SELECT backup_id, topic, "partition", min(start_offset) AS fr FROM ({SEGMENTS}) GROUP BY ALL),
b AS (SELECT st.backup_id, base.*, fr FROM base JOIN st USING (topic, "partition")),
a AS ({arch})
SELECT coalesce(b.backup_id, a.backup_id) AS backup_id, coalesce(b.topic, a.topic) AS topic,
  coalesce(b."partition", a."partition") AS "partition", coalesce(b.day, a.day) AS day,
  CASE WHEN b.day IS NULL THEN 'unknown_day'
       WHEN b.first_offset >= b.fr AND a.day IS NOT NULL AND a.count = b.count AND a.min_ts = b.min_ts AND a.max_ts = b.max_ts
            AND a.first_offset = b.first_offset AND a.last_offset = b.last_offset AND a.sha256 = b.sha256 THEN 'match'
       WHEN b.first_offset < b.fr AND a.count <= b.count THEN 'partial_ok'
       WHEN a.day IS NULL THEN 'missing' ELSE 'mismatch' END AS status
FROM b FULL JOIN a ON a.backup_id = b.backup_id AND a.topic = b.topic AND a."partition" = b."partition" AND a.day = b.day'''


RECONCILE_DAYS_SQL = _reconcile_sql()


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest documents assembled from the archive tables, parsed back into segment rows."""
    from offsetvault.sources.manifests import manifest_segments, parse_documents

    t = Tables(spark, folder)
    docs = A.manifest_documents(t.archive_topics, t.archive_segments, t.archive_ranges)
    return manifest_segments(parse_documents(docs))


MANIFEST_SEGMENT_ROWS_SQL = '''
SELECT DISTINCT backup_id, topic, "partition", object_key, start_offset, end_offset, record_count, start_timestamp,
  end_timestamp, uncompressed_size, compressed_size FROM archive_segments
WHERE backup_id IN (SELECT backup_id FROM archive_topics)'''
