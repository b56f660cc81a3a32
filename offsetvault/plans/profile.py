"""Profiling jobs over the log and the broker's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offsetvault.operators import profile as P
from offsetvault.operators.readings import reading
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

# "Now" of the broker readings, and the instant archives start from, in epoch ms.
NOW_MS = 1_767_225_600_000
SINCE_MS = 1_759_449_600_000


def wire_frames(spark: SparkSession, folder: str) -> DataFrame:
    return P.wire_frames(Tables(spark, folder).log_records)


def schema_usage(spark: SparkSession, folder: str) -> DataFrame:
    return P.schema_usage(Tables(spark, folder).log_records)


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.partition_profile(t.log_records, reading(t.partition_offsets, "earliest"))


def offset_breaks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.offset_breaks(t.log_records, t.restored_records)


def late_records(spark: SparkSession, folder: str, as_of: int = NOW_MS, out_dir: str | None = None) -> DataFrame:
    """Late and future records; also writes the largest lateness per topic (the pad a
    time-window restore needs) next to them."""
    out = out_dir or fresh_dir(spark, "late")
    P.late_records(Tables(spark, folder).log_records, as_of).write.mode("errorifexists").parquet(f"{out}/records")
    rows = spark.read.parquet(f"{out}/records")
    P.largest_lateness(rows).write.mode("errorifexists").parquet(f"{out}/largest_lateness")
    return rows


def offsets_for_time(spark: SparkSession, folder: str, instant: int = SINCE_MS) -> DataFrame:
    t = Tables(spark, folder)
    return P.offsets_for_time(t.log_records, reading(t.partition_offsets, "earliest"), instant)


def batch_fit(spark: SparkSession, folder: str, batch_size: int = 250, max_bytes: int = 1_048_576) -> DataFrame:
    return P.batch_fit(Tables(spark, folder).log_records, batch_size, max_bytes)


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.assign_segments(t.log_records, reading(t.broker_segments, "earliest"))


def segment_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.segment_stats(t.log_records, reading(t.broker_segments, "earliest"))


def key_placement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.key_placement(t.log_records, reading(t.partition_offsets, "earliest"))


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.snapshot_drift(t.partition_offsets, t.broker_segments)


# DuckDB statements of the same results over views named after the tables.
LOG = 'SELECT DISTINCT * FROM log_records'
EARLIEST_OFFSETS = '''SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM partition_offsets) WHERE observed_at = m'''
EARLIEST_SEGMENTS = '''SELECT DISTINCT topic, "partition", base_offset, log_bytes, index_max_ts, active FROM (
  SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS m FROM broker_segments) WHERE observed_at = m'''
SCHEMA_ID_SQL = '''CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
  THEN CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT)::BIGINT END'''


def le_signed_sql(blob: str, width: int) -> str:
    """DuckDB: little-endian signed integer of a blob of exactly ``width`` bytes, else null."""
    hx = f"hex({blob})"
    rev = " || ".join(f"substr({hx}, {2 * i + 1}, 2)" for i in range(width - 1, -1, -1))
    u = f"CAST('0x' || {rev} AS UBIGINT)::HUGEINT"
    top = 1 << (8 * width)
    sign = 1 << (8 * width - 1)
    return (f"CASE WHEN octet_length({blob}) = {width} THEN "
            f"(CASE WHEN {u} >= {sign} THEN {u} - {top} ELSE {u} END)::BIGINT END")


def last_header_sql(headers: str, name: str) -> str:
    """DuckDB: value of the last header with this name, null when absent."""
    return f"list_filter({headers}, lambda h: h.key = '{name}')[-1].value"

FRAMED_SCHEMA_IDS_SQL = f'''
SELECT topic, "partition", "offset", {SCHEMA_ID_SQL} AS schema_id, ({SCHEMA_ID_SQL}) IS NULL AS bad_magic
FROM ({LOG})'''

SCHEMA_ID_COUNTS_SQL = f'''
SELECT topic, schema_id, count(*) AS records FROM ({FRAMED_SCHEMA_IDS_SQL}) GROUP BY ALL'''

LATE_AND_FUTURE_SQL = f'''
WITH l AS (SELECT topic, "partition", "offset", ts_ms,
  max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rm
  FROM ({LOG}))
SELECT 'late' AS kind, topic, "partition", "offset", ts_ms, rm - ts_ms AS lateness FROM l WHERE ts_ms < rm
UNION ALL
SELECT 'future', topic, "partition", "offset", ts_ms, NULL FROM l WHERE ts_ms > {NOW_MS}'''

LOG_AND_RESTORE_BREAKS_SQL = f'''
WITH l AS (SELECT topic, "partition", "offset",
  lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM ({LOG})),
r2 AS (SELECT topic, "partition", "offset",
  {le_signed_sql(last_header_sql("headers", "x-original-offset"), 8)} AS src FROM restored_records),
r3 AS (SELECT *, lag(src) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS ps FROM r2 WHERE src IS NOT NULL)
SELECT 'log' AS kind, topic, "partition", p AS prev_offset, "offset" FROM l WHERE p IS NOT NULL AND "offset" <> p + 1
UNION ALL
SELECT 'restore', topic, "partition", ps, src FROM r3 WHERE ps IS NOT NULL AND src <= ps'''

PARTITION_PROFILE_SQL = f'''
WITH r AS ({EARLIEST_OFFSETS}),
l AS (SELECT l.*, r.log_start, r.high_watermark,
  lag("offset") OVER (PARTITION BY l.topic, l."partition" ORDER BY "offset") AS p,
  max(ts_ms) OVER (PARTITION BY l.topic, l."partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rm
  FROM ({LOG}) l JOIN r USING (topic, "partition") WHERE "offset" >= log_start AND "offset" < high_watermark),
s AS (SELECT topic, "partition", count(*) AS n, min(ts_ms) AS min_ts, max(ts_ms) AS max_ts,
  count(*) FILTER (WHERE p IS NOT NULL AND "offset" <> p + 1) AS breaks,
  count(*) FILTER (WHERE ts_ms < rm) AS late, count(*) FILTER (WHERE ts_type <> 0) AS nct,
  count(*) FILTER (WHERE ({SCHEMA_ID_SQL}) IS NULL) AS bm FROM l GROUP BY ALL)
SELECT topic, "partition", coalesce(n, 0) AS count, min_ts, max_ts, coalesce(breaks, 0) AS breaks,
  coalesce(late, 0) AS late, coalesce(nct, 0) AS not_create_time, coalesce(bm, 0) AS bad_magic,
  coalesce(n, 0) = high_watermark - log_start AS count_ok
FROM r LEFT JOIN s USING (topic, "partition")'''

FIRST_OFFSET_AT_INSTANT_SQL = f'''
WITH r AS ({EARLIEST_OFFSETS}),
h AS (SELECT l.topic, l."partition", min({{'o': "offset", 't': ts_ms}}) AS hit FROM ({LOG}) l JOIN r USING (topic, "partition")
  WHERE "offset" >= log_start AND "offset" < high_watermark AND ts_ms >= {SINCE_MS} GROUP BY ALL)
SELECT topic, "partition", hit.o AS "offset", hit.t AS ts_ms FROM r LEFT JOIN h USING (topic, "partition")'''

RECORD_SIZE_SQL = '''(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)
  + coalesce(list_sum(list_transform(headers, lambda h: coalesce(octet_length(encode(h.key)), 0) + coalesce(octet_length(h.value), 0))), 0))'''

LARGEST_RECORD_BATCH_SQL = f'''
SELECT topic, max({RECORD_SIZE_SQL})::BIGINT AS largest, (250 * (max({RECORD_SIZE_SQL}) + 80) + 61)::BIGINT AS needed,
  250 * (max({RECORD_SIZE_SQL}) + 80) + 61 <= 1048576 AS fits FROM ({LOG}) GROUP BY topic'''

RECORD_SEGMENT_SQL = f'''
SELECT l.topic, l."partition", l."offset",
  (SELECT max(s.base_offset) FROM ({EARLIEST_SEGMENTS}) s WHERE s.topic = l.topic AND s."partition" = l."partition" AND s.base_offset <= l."offset") AS base_offset
FROM ({LOG}) l'''

SEGMENT_CONTENTS_SQL = f'''
WITH s AS ({EARLIEST_SEGMENTS}), a AS ({RECORD_SEGMENT_SQL}),
h AS (SELECT a.topic, a."partition", a.base_offset, count(*) AS n, min(a."offset") AS fo, max(a."offset") AS lo,
  min(l.ts_ms) AS mn, max(l.ts_ms) AS mx FROM a JOIN ({LOG}) l USING (topic, "partition", "offset")
  WHERE a.base_offset IS NOT NULL GROUP BY ALL)
SELECT topic, "partition", base_offset, coalesce(n, 0) AS count, fo AS first_offset, lo AS last_offset, mn AS min_ts, mx AS max_ts,
  active OR coalesce(mx = index_max_ts, mx IS NULL AND index_max_ts IS NULL) AS index_ok
FROM s LEFT JOIN h USING (topic, "partition", base_offset)'''

READING_CHANGES_SQL = '''
WITH o AS (SELECT DISTINCT * FROM partition_offsets),
o0 AS (SELECT * FROM o WHERE observed_at = (SELECT min(observed_at) FROM o o2 WHERE o2.topic = o.topic AND o2."partition" = o."partition")),
o1 AS (SELECT * FROM o WHERE observed_at = (SELECT max(observed_at) FROM o o2 WHERE o2.topic = o.topic AND o2."partition" = o."partition")),
s AS (SELECT DISTINCT * FROM broker_segments),
s0 AS (SELECT * FROM s WHERE observed_at = (SELECT min(observed_at) FROM s s2 WHERE s2.topic = s.topic AND s2."partition" = s."partition")),
s1 AS (SELECT * FROM s WHERE observed_at = (SELECT max(observed_at) FROM s s2 WHERE s2.topic = s.topic AND s2."partition" = s."partition"))
SELECT 'watermark' AS kind, coalesce(o0.topic, o1.topic) AS topic, coalesce(o0."partition", o1."partition") AS "partition",
  NULL::BIGINT AS base_offset, o0.log_start AS before_value, o1.log_start AS after_value
FROM o0 FULL JOIN o1 USING (topic, "partition")
WHERE o0.log_start IS DISTINCT FROM o1.log_start OR o0.high_watermark IS DISTINCT FROM o1.high_watermark
UNION ALL
SELECT CASE WHEN s1.log_bytes IS NULL THEN 'segment_removed' WHEN s0.log_bytes IS NULL THEN 'segment_added' ELSE 'segment_resized' END,
  topic, "partition", base_offset, s0.log_bytes, s1.log_bytes
FROM s0 FULL JOIN s1 USING (topic, "partition", base_offset)
WHERE s0.log_bytes IS DISTINCT FROM s1.log_bytes'''
