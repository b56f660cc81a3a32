"""Restore jobs: plan windows, restore windows or whole archives, and verify what was restored."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.functions.paths import refuse_existing
from offsetvault.functions.records import provenance_columns, provenance_entries
from offsetvault.operators import bins
from offsetvault.operators import objects as OB
from offsetvault.operators import payloads as PL
from offsetvault.operators import restore as RS
from offsetvault.operators.archive import manifest_rows, segment_records, with_record_columns
from offsetvault.operators.fingerprint import copied_day_digests, day_digests
from offsetvault.operators.fingerprint import restored_day_digests as restored_buckets
from offsetvault.operators.profile import restore_breaks
from offsetvault.operators.readings import in_range, reading
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

RECORD_COLUMNS = ["ts_ms", "ts_type", "key", "value", "headers"]
TELEMETRY_PREFIX = "plant-telemetry-"


def plan_windows(spark: SparkSession, folder: str) -> DataFrame:
    return RS.plan_windows(Tables(spark, folder).restore_requests).select(*RS.WINDOW_COLUMNS)


def select_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RS.select_segments(RS.plan_windows(t.restore_requests), t.archive_segments)


def _archive_records(t: Tables, windows: DataFrame, columns: list[str]) -> DataFrame:
    return RS.archive_window_records(t.log_records, t.archive_segments, windows, columns)


def predict_window_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RS.predict_window_loss(_archive_records(t, RS.plan_windows(t.restore_requests), []))


def restore_loss_forecast(spark: SparkSession, folder: str, pad_ms: int = RS.DEFAULT_PAD_MS) -> DataFrame:
    t = Tables(spark, folder)
    windows = RS.plan_windows(t.restore_requests)
    return RS.restore_loss_forecast(_archive_records(t, windows, []), windows, pad_ms)


def window_restore(spark: SparkSession, folder: str, out_dir: str | None = None, cluster: str = "source") -> DataFrame:
    """Restore every audit and as-at request into its own target topic under ``out_dir``.

    Each target is ``<out_dir>/topics/topic=<target>``; an existing target is refused. Restored
    rows carry provenance headers. Returns request, partition, source offset, time, new offset.
    """
    t = Tables(spark, folder)
    windows = RS.plan_windows(t.restore_requests)
    out = out_dir or fresh_dir(spark, "window-restore")
    for row in windows.select("target_topic").distinct().collect():
        refuse_existing(spark, f"{out}/topics/topic={row['target_topic']}", "target topic")
    log = bins.in_hull(t.log_records, windows.withColumnRenamed("source_topic", "topic"), ["topic"], "ts_ms", "window_start", "window_end")
    restored = RS.restore_window(_archive_records(t, windows, []), log, cluster)
    (restored.select(F.col("target_topic").alias("topic"), "partition", "offset", "ts_ms", "ts_type", "key", "value",
                     "headers", "request_id", "source_offset")
     .write.mode("append").partitionBy("topic").parquet(f"{out}/topics"))
    written = spark.read.parquet(f"{out}/topics")
    return written.select("request_id", "partition", "source_offset", "ts_ms", "offset")


def restore_from_objects(spark: SparkSession, folder: str, out_dir: str | None = None, cluster: str = "source") -> DataFrame:
    """Store every archive's segments as objects, then serve every restore request, full ones too, from these alone."""
    t = Tables(spark, folder)
    out = out_dir or fresh_dir(spark, "object-restore")
    manifest = OB.store_segments(spark, t.log_records, t.archive_segments, f"{out}/archive", cluster)
    columns = ["request_id", "backup_id", "source_topic", "target_topic", "window_start", "window_end"]
    everything = t.restore_requests.filter(F.col("kind") == "full").withColumns(
        {"window_start": F.lit(-(1 << 63)), "window_end": F.lit((1 << 63) - 1)})
    windows = RS.plan_windows(t.restore_requests).select(*columns).unionByName(everything.select(*columns))
    return OB.restore_objects(spark, manifest, windows, f"{out}/restored")


#: A restored topic must not lose its old records to retention at once.
KEEP_ALL = {"retention.ms": "-1", "retention.bytes": "-1"}


def merged_configuration(topics: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """Captured topic settings with ``overrides`` replacing or adding entries, one row per setting."""
    names = list(overrides)
    kept = F.filter("configurations", lambda c: ~c["name"].isin(names)) if names else F.col("configurations")
    added = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("value")) for k, v in overrides.items()])
    merged = F.concat(kept, added) if names else kept
    return (topics.select("backup_id", "topic", F.explode(merged).alias("c"))
            .select("backup_id", "topic", F.col("c.name").alias("name"), F.col("c.value").alias("value")))


def full_restore(spark: SparkSession, folder: str, out_dir: str | None = None, backup_suffix: str = "-full",
                 topic_prefix: str = TELEMETRY_PREFIX, target_suffix: str = "-restored",
                 overrides: dict[str, str] | None = None, cluster: str = "source") -> DataFrame:
    """Restore the whole full backup of a topic into ``<topic><target_suffix>``.

    Same partitions, order and timestamps; new offsets from 0 per partition. Writes the restored
    records, the captured configuration with ``overrides`` applied, and the snapshot's consumer
    group offsets translated to the new offsets. Refuses an existing target.
    """
    t = Tables(spark, folder)
    seg = (manifest_rows(t.archive_segments).filter(F.col("backup_id").endswith(backup_suffix)
                                                    & F.col("topic").startswith(topic_prefix)))
    out = out_dir or fresh_dir(spark, "full-restore")
    targets = seg.select("topic").distinct().collect()
    for row in targets:
        refuse_existing(spark, f"{out}/topics/topic={row['topic']}{target_suffix}", "target topic")
    log = t.log_records.filter(F.col("topic").isin([row["topic"] for row in targets]))
    recs = (segment_records(log, seg.select("backup_id", "topic", "partition", "start_offset", "end_offset"), [], keep_bin=True)
            .select("topic", "partition", "_bin", "offset").dropDuplicates())
    width = bins.DEFAULT_WIDTH
    recs = recs.withColumnRenamed("offset", "source_offset")
    numbered = bins.dense_numbering(recs, "source_offset", "offset", keys=("topic", "partition")).drop("_bin")
    numbered = with_record_columns(numbered, log, RECORD_COLUMNS, "source_offset")
    restored = numbered.select(
        F.concat(F.col("topic"), F.lit(target_suffix)).alias("target"), "topic", "partition", "offset", "ts_ms",
        "ts_type", "key", "value", "source_offset",
        F.concat("headers", provenance_entries(F.col("partition"), F.col("source_offset"), F.col("ts_ms"),
                                               F.lit(cluster))).alias("headers"))
    (restored.drop("topic").withColumnRenamed("target", "topic")
     .write.mode("append").partitionBy("topic").parquet(f"{out}/topics"))
    written = spark.read.parquet(f"{out}/topics")
    topics = t.archive_topics.join(seg.select("backup_id", "topic").distinct(), ["backup_id", "topic"], "left_semi")
    merged_configuration(topics, KEEP_ALL if overrides is None else overrides).write.mode("errorifexists").parquet(f"{out}/configuration")
    snap = (t.group_offsets.filter((F.col("source") == "snapshot") & F.col("topic").startswith(topic_prefix))
            .select("group_id", "topic", "partition", "committed").dropDuplicates())
    rows = written.select(F.regexp_replace("topic", f"{target_suffix}$", "").alias("topic"), "partition",
                          "offset", "source_offset")
    probes = snap.filter(F.col("committed") >= 0).select("topic", "partition", "committed").distinct()
    hit = bins.forward_asof(rows, probes, ["topic", "partition"], "source_offset", "offset", "committed", width)
    end = rows.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    (snap.filter(F.col("committed") >= 0).join(hit, ["topic", "partition", "committed"], "left")
     .join(end, ["topic", "partition"], "left")
     .select("group_id", F.concat("topic", F.lit(target_suffix)).alias("topic"), "partition", "committed",
             F.coalesce("asof_target", "_end", F.lit(0)).alias("target_offset"))
     .write.mode("errorifexists").parquet(f"{out}/group_offsets"))
    return written.select("partition", "source_offset", "ts_ms", "offset")


def provenance_headers(spark: SparkSession, folder: str) -> DataFrame:
    return RS.provenance_headers(Tables(spark, folder).restored_records)


def provenance_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RS.provenance_audit(t.restored_records, t.log_records)


def _snapshot_for_restored(t: Tables, suffix: str = "-asat") -> DataFrame:
    restored_topics = t.restored_records.select(F.regexp_replace("topic", f"{suffix}$", "").alias("topic")).distinct()
    return (t.group_offsets.filter(F.col("source") == "snapshot").dropDuplicates()
            .join(restored_topics, "topic", "left_semi"))


def translate_offsets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RS.translate_offsets(_snapshot_for_restored(t), t.restored_records)


def verify_offset_mapping(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    expected = RS.translate_offsets(_snapshot_for_restored(t), t.restored_records)
    observed = t.group_offsets.filter(F.col("source") == "target").select("group_id", "partition", "committed").dropDuplicates()
    return RS.verify_offset_mapping(expected, observed)


def restored_day_digests(spark: SparkSession, folder: str) -> DataFrame:
    return restored_buckets(Tables(spark, folder).restored_records)


def verify_restore(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile the restored as-at topic with the log per source partition and day; writes
    gates for source order, time preservation and nothing outside the window."""
    t = Tables(spark, folder)
    restored = t.restored_records
    topics = [r["topic"] for r in restored.select("topic").distinct().collect()]
    req = (RS.plan_windows(t.restore_requests).filter(F.col("target_topic").isin(topics))
           .join(t.restore_requests.filter(F.col("kind") == "as_at").select("request_id"), "request_id", "left_semi"))
    w = req.first()
    if w is None:
        raise ValueError("no as-at request restored into the given topic")
    windows = req.filter(F.col("request_id") == w["request_id"])
    archive = _archive_records(t, windows, [])
    result = RS.verify_restore(restored, w["window_start"], w["window_end"], w["source_topic"], archive, t.log_records)
    out = out_dir or fresh_dir(spark, "verify-restore")
    result.write.mode("errorifexists").parquet(f"{out}/days")
    written = spark.read.parquet(f"{out}/days")
    prov = RS.provenance_headers(restored)
    breaks = restore_breaks(restored)
    src_ts = prov.join(restored.select("topic", "partition", "offset", "ts_ms"), ["topic", "partition", "offset"])
    gates = [
        breaks.agg(F.count("*").alias("n")).select(
            F.lit("source_order").alias("name"), (F.col("n") == 0).alias("passed"),
            F.format_string("%d source offsets out of order", "n").alias("detail")),
        src_ts.agg(F.count_if(F.col("source_ts").isNotNull() & (F.col("source_ts") != F.col("ts_ms"))).alias("n")).select(
            F.lit("time_preserved").alias("name"), (F.col("n") == 0).alias("passed"),
            F.format_string("%d timestamps changed", "n").alias("detail")),
        restored.agg(F.count_if((F.col("ts_ms") < F.lit(w["window_start"])) | (F.col("ts_ms") > F.lit(w["window_end"]))).alias("n")).select(
            F.lit("inside_window").alias("name"), (F.col("n") == 0).alias("passed"),
            F.format_string("%d records outside the window", "n").alias("detail")),
        written.agg(F.count("*").alias("days"), F.count_if(~F.col("explained")).alias("n")).select(
            F.lit("differences_explained").alias("name"), ((F.col("n") == 0) & (F.col("days") > 0)).alias("passed"),
            F.format_string("%d of %d days unexplained", "n", "days").alias("detail")),
        PL.decode_sample_check(restored, PL.registry_schemas(t.schema_registry))
        .agg(F.count("*").alias("n"), F.count_if(~(F.col("decoded") & F.col("time_ok"))).alias("bad")).select(
            F.lit("decode_samples").alias("name"), ((F.col("bad") == 0) & (F.col("n") > 0)).alias("passed"),
            F.format_string("%d of %d samples fail", "bad", "n").alias("detail")),
        RS.verify_offset_mapping(RS.translate_offsets(_snapshot_for_restored(t), restored),
                                 t.group_offsets.filter(F.col("source") == "target")
                                 .select("group_id", "partition", "committed").dropDuplicates())
        .agg(F.count("*").alias("n"), F.count_if(F.col("status") != "ok").alias("bad")).select(
            F.lit("groups_mapped").alias("name"), (F.col("bad") == 0).alias("passed"),
            F.format_string("%d of %d group positions not mapped", "bad", "n").alias("detail")),
    ]
    g = gates[0]
    for x in gates[1:]:
        g = g.unionByName(x)
    g.withColumn("phase", F.lit("verify-restore")).write.mode("errorifexists").parquet(f"{out}/gates")
    return written


def verify_restored_topics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile every restored topic (full, audit or as-at) with its source per partition and day.

    Writes the days, and a verdict for each topic: days that differ, source offsets out of order, timestamps changed
    or outside the window, and sampled values that don't decode. A topic without restored rows fails.
    """
    t = Tables(spark, folder)
    runs = t.restore_runs.drop("configurations").dropDuplicates(["target_topic"])
    copies = t.restored_copies
    frozen = reading(t.partition_offsets, "earliest").select("topic", "partition", "log_start", "high_watermark")
    log = t.log_records.join(runs.select(F.col("source_topic").alias("topic")).distinct(), "topic", "left_semi")
    open_end = F.lit(1 << 62)
    windows = runs.filter(F.coalesce("window_start", "window_end").isNotNull()).select(
        F.col("target_topic").alias("request_id"), "backup_id", "source_topic",
        F.coalesce("window_start", -open_end).alias("window_start"), F.coalesce("window_end", open_end).alias("window_end"))
    lost = RS.lost_by_bounds(RS.archive_window_records(t.log_records, t.archive_segments, windows, []))
    out = out_dir or fresh_dir(spark, "verify-restored-topics")
    RS.reconcile_copies(runs, day_digests(in_range(log, frozen)), copied_day_digests(copies), lost
                        ).write.mode("errorifexists").parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    source_ts = provenance_columns(F.col("headers"))["source_ts"]
    outside = (F.col("ts_ms") < F.col("window_start")) | (F.col("ts_ms") > F.col("window_end"))
    rows = (copies.withColumnRenamed("topic", "target_topic").join(runs, "target_topic").groupBy("target_topic")
            .agg(F.count("*").alias("records"), F.count_if(source_ts != F.col("ts_ms")).alias("times_changed"),
                 F.count_if(outside).alias("outside_window")))
    bad_days = days.groupBy("target_topic").agg(F.count_if(F.col("status").isin("differs", "excess")).alias("bad_days"))
    order = restore_breaks(copies).groupBy(F.col("topic").alias("target_topic")).agg(F.count("*").alias("out_of_order"))
    samples = (PL.decode_sample_check(copies, PL.registry_schemas(t.schema_registry))
               .groupBy(F.col("topic").alias("target_topic")).agg(F.count_if(~F.col("decoded")).alias("undecoded")))
    verdict = runs.select("target_topic")
    for part in (rows, bad_days, order, samples):
        verdict = verdict.join(part, "target_topic", "left")
    verdict = verdict.na.fill(0)
    faults = [F.col(c) == 0 for c in ("bad_days", "out_of_order", "times_changed", "outside_window", "undecoded")]
    (verdict.withColumn("passed", reduce(and_, faults, F.col("records") > 0))
     .write.mode("errorifexists").parquet(f"{out}/verdicts"))
    return days


# DuckDB statements of the same results over views named after the tables.
WINDOWS_SQL = '''
SELECT request_id, backup_id, source_topic, target_topic, bounds,
  CASE WHEN kind = 'audit' THEN fl - coalesce(pad_ms, 259200000) ELSE anchor_ms - range_ms END AS window_start,
  CASE WHEN kind = 'audit' THEN anchor_ms + coalesce(pad_ms, 259200000) ELSE anchor_ms - 1 END AS window_end,
  CASE WHEN kind = 'audit' THEN fl ELSE anchor_ms - range_ms END AS exact_start,
  CASE WHEN kind = 'audit' THEN anchor_ms ELSE anchor_ms - 1 END AS exact_end
FROM (SELECT *, (anchor_ms - months::BIGINT * 2592000000) - ((anchor_ms - months::BIGINT * 2592000000) % 86400000 + 86400000) % 86400000 AS fl
      FROM restore_requests WHERE kind IN ('audit', 'as_at'))'''

RESTORE_WINDOWS_SQL = f'SELECT request_id, window_start, window_end, exact_start, exact_end FROM ({WINDOWS_SQL})'

SELECTED_SEGMENTS_SQL = f'''
SELECT w.request_id, s.object_key, s."partition", s.start_offset
FROM ({WINDOWS_SQL}) w JOIN (SELECT DISTINCT * FROM archive_segments) s ON s.backup_id = w.backup_id AND s.topic = w.source_topic
WHERE NOT coalesce(s.end_timestamp < w.window_start, false) AND NOT coalesce(s.start_timestamp > w.window_end, false)'''

ARCHIVE_WINDOW_RECORDS = f'''
SELECT w.*, l."partition", l."offset", l.ts_ms, s.start_timestamp, s.end_timestamp,
  min(l.ts_ms) OVER (PARTITION BY s.object_key) AS seg_min, max(l.ts_ms) OVER (PARTITION BY s.object_key) AS seg_max
FROM ({WINDOWS_SQL}) w JOIN (SELECT DISTINCT * FROM archive_segments) s ON s.backup_id = w.backup_id AND s.topic = w.source_topic
JOIN (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records) l
  ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset'''

WINDOW_LOSS_SQL = f'''
WITH a AS ({ARCHIVE_WINDOW_RECORDS}),
d AS (SELECT request_id, "partition", CAST(to_days(CAST(floor(ts_ms / 86400000) AS INTEGER)) + DATE '1970-01-01' AS DATE) AS day, count(*) AS lost
  FROM a WHERE bounds = 'first_last' AND ts_ms BETWEEN window_start AND window_end
  AND (coalesce(end_timestamp < window_start, false) OR coalesce(start_timestamp > window_end, false)) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY lost DESC, day, "partition")::INTEGER AS rank FROM d'''

LOSS_FORECAST_SQL = f'''
WITH a AS (SELECT * FROM ({ARCHIVE_WINDOW_RECORDS}) WHERE ts_ms BETWEEN window_start AND window_end),
g AS (SELECT request_id, count(*) AS in_window,
  count(*) FILTER (WHERE coalesce(end_timestamp < window_start, false) OR coalesce(start_timestamp > window_end, false)) AS lost_first_last,
  count(*) FILTER (WHERE coalesce(end_timestamp < window_start - 259200000, false) OR coalesce(start_timestamp > window_end + 259200000, false)) AS lost_padded
  FROM a GROUP BY ALL)
SELECT w.request_id, coalesce(in_window, 0) AS in_window, coalesce(lost_first_last, 0) AS lost_first_last,
  coalesce(lost_padded, 0) AS lost_padded FROM ({WINDOWS_SQL}) w LEFT JOIN g USING (request_id)'''

WINDOW_RESTORE_ROWS_SQL = f'''
WITH a AS ({ARCHIVE_WINDOW_RECORDS}),
s AS (SELECT DISTINCT request_id, "partition", "offset", ts_ms FROM a WHERE ts_ms BETWEEN window_start AND window_end
  AND CASE WHEN bounds = 'min_max' THEN NOT coalesce(seg_max < window_start, false) AND NOT coalesce(seg_min > window_end, false)
      ELSE NOT coalesce(end_timestamp < window_start, false) AND NOT coalesce(start_timestamp > window_end, false) END)
SELECT request_id, "partition", "offset" AS source_offset, ts_ms,
  row_number() OVER (PARTITION BY request_id, "partition" ORDER BY "offset") - 1 AS "offset" FROM s'''

FULL_RESTORE_ROWS_SQL = '''
WITH s AS (SELECT DISTINCT * FROM archive_segments WHERE backup_id LIKE '%-full' AND topic LIKE 'plant-telemetry-%'),
r AS (SELECT DISTINCT l.topic, l."partition", l."offset", l.ts_ms FROM (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records) l
  JOIN s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" BETWEEN s.start_offset AND s.end_offset)
SELECT "partition", "offset" AS source_offset, ts_ms,
  row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS "offset" FROM r'''


def _prov_sql(name: str, width: int) -> str:
    from offsetvault.plans.profile import last_header_sql, le_signed_sql

    return le_signed_sql(last_header_sql("headers", name), width)


PROVENANCE_SQL = f'''
SELECT topic, "partition", "offset", ({_prov_sql("x-source-partition", 4)})::INTEGER AS source_partition,
  {_prov_sql("x-original-offset", 8)} AS source_offset, {_prov_sql("x-original-timestamp", 8)} AS source_ts,
  decode(list_filter(headers, lambda h: h.key = 'x-source-cluster')[-1].value) AS source_cluster
FROM restored_records'''

TRANSLATED_OFFSETS_SQL = f'''
WITH p AS (SELECT * FROM ({PROVENANCE_SQL}) WHERE source_offset IS NOT NULL),
g AS (SELECT DISTINCT group_id, topic, "partition", committed FROM group_offsets
  WHERE source = 'snapshot' AND committed >= 0 AND topic IN (SELECT DISTINCT regexp_replace(topic, '-asat$', '') FROM restored_records))
SELECT g.group_id, g."partition", g.committed,
  coalesce((SELECT min(p."offset") FROM p WHERE p."partition" = g."partition" AND p.source_offset >= g.committed),
           (SELECT max(p."offset") + 1 FROM p WHERE p."partition" = g."partition"), 0) AS target_offset
FROM g'''

OFFSET_MAPPING_SQL = f'''
WITH e AS ({TRANSLATED_OFFSETS_SQL}),
o AS (SELECT DISTINCT group_id, "partition", committed FROM group_offsets WHERE source = 'target')
SELECT coalesce(e.group_id, o.group_id) AS group_id, coalesce(e."partition", o."partition") AS "partition",
  e.target_offset AS expected_offset, o.committed AS observed_offset,
  CASE WHEN o.group_id IS NULL THEN 'missing_target' WHEN e.group_id IS NULL THEN 'unexpected'
       WHEN e.target_offset = o.committed THEN 'ok' ELSE 'wrong' END AS status
FROM e FULL JOIN o ON e.group_id = o.group_id AND e."partition" = o."partition"'''


def _restored_sql() -> str:
    return f'''SELECT *, ({_prov_sql("x-source-partition", 4)})::INTEGER AS sp, {_prov_sql("x-original-offset", 8)} AS so,
  {_prov_sql("x-original-timestamp", 8)} AS sts FROM restored_records'''


def _restored_buckets_sql() -> str:
    from offsetvault.plans.baseline import day_buckets_sql

    src = f"SELECT * FROM ({_restored_sql()}) WHERE so IS NOT NULL AND sp IS NOT NULL"
    inner = day_buckets_sql(src, keys="sp", order='"offset", "partition"', partition="sp", offset="so", first_last="so")
    return f'SELECT sp AS "partition", day, count, min_ts, max_ts, first_offset, last_offset, sha256 FROM ({inner})'


RESTORED_BUCKETS_SQL = _restored_buckets_sql()

PROVENANCE_DEFECTS_SQL = f'''
WITH r AS (SELECT *, len(list_filter(headers, lambda h: h.key = 'x-original-offset')) > 0 AS has_off,
  octet_length(list_filter(headers, lambda h: h.key = 'x-original-offset')[-1].value) = 8 AS off8,
  len(headers) <> len(list_distinct(list_transform(headers, lambda h: h.key))) AS rep FROM ({_restored_sql()})),
l AS (SELECT DISTINCT topic, "partition", "offset", key, value, ts_ms FROM log_records)
SELECT r.topic, r."partition", count(*) AS records, count(*) FILTER (WHERE NOT has_off) AS missing_offset,
  count(*) FILTER (WHERE has_off AND NOT coalesce(off8, false)) AS bad_offset,
  count(*) FILTER (WHERE so IS NOT NULL AND (l."offset" IS NULL OR l.key IS DISTINCT FROM r.key OR l.value IS DISTINCT FROM r.value
    OR l.ts_ms <> r.ts_ms)) AS offset_mismatch,
  count(*) FILTER (WHERE sts IS NOT NULL AND sts <> r.ts_ms) AS time_mismatch,
  count(*) FILTER (WHERE sp IS NOT NULL AND sp <> r."partition") AS partition_mismatch,
  count(*) FILTER (WHERE rep) AS repeated_names, count(*) FILTER (WHERE r.ts_type <> 0) AS not_create_time
FROM r LEFT JOIN l ON l.topic = regexp_replace(r.topic, '-asat$', '') AND l."partition" = coalesce(r.sp, r."partition")
  AND l."offset" = r.so
GROUP BY ALL'''

RESTORE_DAYS_SQL = f'''
WITH w AS (SELECT * FROM ({WINDOWS_SQL}) WHERE target_topic IN (SELECT DISTINCT topic FROM restored_records)
  AND request_id IN (SELECT request_id FROM restore_requests WHERE kind = 'as_at') ORDER BY request_id LIMIT 1),
rr AS (SELECT sp AS "partition", so, CAST(floor(ts_ms / 86400000) AS BIGINT) AS d FROM ({_restored_sql()}) WHERE so IS NOT NULL),
inside AS (SELECT d FROM (SELECT DISTINCT d FROM (SELECT d FROM rr UNION ALL
  SELECT CAST(floor(ts_ms / 86400000) AS BIGINT) FROM log_records)) , w WHERE d * 86400000 >= w.window_start AND d * 86400000 + 86399999 <= w.window_end),
rd AS (SELECT "partition", d, count(DISTINCT so) AS rc FROM rr WHERE d IN (SELECT d FROM inside) GROUP BY ALL),
bd AS (SELECT l."partition", CAST(floor(ts_ms / 86400000) AS BIGINT) AS d, count(*) AS bc
  FROM (SELECT DISTINCT topic, "partition", "offset", ts_ms FROM log_records) l, w
  WHERE l.topic = w.source_topic AND ts_ms BETWEEN w.window_start AND w.window_end GROUP BY ALL),
a AS (SELECT * FROM ({ARCHIVE_WINDOW_RECORDS}) WHERE request_id = (SELECT request_id FROM w)),
lo AS (SELECT "partition", CAST(floor(ts_ms / 86400000) AS BIGINT) AS d, count(DISTINCT "offset") AS pl FROM a
  WHERE ts_ms BETWEEN window_start AND window_end AND NOT CASE WHEN bounds = 'min_max'
    THEN NOT coalesce(seg_max < window_start, false) AND NOT coalesce(seg_min > window_end, false)
    ELSE NOT coalesce(end_timestamp < window_start, false) AND NOT coalesce(start_timestamp > window_end, false) END GROUP BY ALL),
j AS (SELECT coalesce(bd."partition", rd."partition") AS "partition", coalesce(bd.d, rd.d) AS d, coalesce(bc, 0) AS b, coalesce(rc, 0) AS r
  FROM (SELECT * FROM bd WHERE d IN (SELECT d FROM inside)) bd FULL JOIN rd ON bd."partition" = rd."partition" AND bd.d = rd.d)
SELECT j."partition", CAST(to_days(CAST(j.d AS INTEGER)) + DATE '1970-01-01' AS DATE) AS day, b AS baseline_count, r AS restored_count,
  coalesce(pl, 0) AS predicted_loss, b = r OR (b - r = coalesce(pl, 0) AND coalesce(pl, 0) > 0) AS explained
FROM j LEFT JOIN lo ON lo."partition" = j."partition" AND lo.d = j.d'''
