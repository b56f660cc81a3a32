"""Freeze each partition's readable range and fingerprint the log per partition and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators.fingerprint import day_digests
from offsetvault.operators.readings import TP, in_range, reading
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables


def baseline_gates(spark: SparkSession, offsets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Gate rows: the high watermark did not move between readings; count equals high - low."""
    first = reading(offsets, "earliest").select(*TP, "log_start", F.col("high_watermark").alias("hw0"))
    last = reading(offsets, "latest").select(*TP, F.col("high_watermark").alias("hw1"))
    counts = buckets.groupBy(*TP).agg(F.sum("count").alias("n"))
    per = (first.join(last, TP, "left").join(counts, TP, "left")
           .select(*TP,
                   F.coalesce(F.col("hw0") == F.col("hw1"), F.lit(False)).alias("stable"),
                   (F.coalesce(F.col("n"), F.lit(0)) == F.col("hw0") - F.col("log_start")).alias("count_ok"),
                   F.coalesce(F.col("n"), F.lit(0)).alias("n"), "hw0", "hw1", "log_start"))
    stable = per.select(F.lit("baseline").alias("phase"),
                        F.concat_ws(".", F.lit("watermarks_stable"), "topic", "partition").alias("name"),
                        F.col("stable").alias("passed"),
                        F.format_string("high watermark %d then %d", "hw0", F.coalesce("hw1", F.lit(-1))).alias("detail"))
    counted = per.select(F.lit("baseline").alias("phase"),
                         F.concat_ws(".", F.lit("count_matches"), "topic", "partition").alias("name"),
                         F.col("count_ok").alias("passed"),
                         F.format_string("%d records, range %d", "n", F.col("hw0") - F.col("log_start")).alias("detail"))
    return stable.unionByName(counted)


def baseline_fingerprint(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Baseline buckets of the log in the earliest reading's range.

    Writes ``baseline`` (the buckets), ``frozen_range`` (the range per partition) and ``gates``
    under ``out_dir`` (a fresh folder under the shared folder when not given), and returns the
    written buckets.
    """
    t = Tables(spark, folder)
    offsets = t.partition_offsets
    frozen = reading(offsets, "earliest").select(*TP, "log_start", "high_watermark", "observed_at")
    buckets = day_digests(in_range(t.log_records, frozen))
    out = out_dir or fresh_dir(spark, "baseline")
    buckets.write.mode("errorifexists").parquet(f"{out}/baseline")
    written = spark.read.parquet(f"{out}/baseline")
    frozen.write.mode("errorifexists").parquet(f"{out}/frozen_range")
    baseline_gates(spark, offsets, written).write.mode("errorifexists").parquet(f"{out}/gates")
    return written


# DuckDB statements: canonical bytes as hex text, hashed once per bucket in order.
def canonical_hex_sql(partition: str = '"partition"', offset: str = '"offset"', headers: str = "headers") -> str:
    """DuckDB expression of a record's canonical bytes as hex (user headers only)."""
    hs = (f"list_filter({headers}, lambda h: h.key NOT IN "
          "('x-original-offset', 'x-original-timestamp', 'x-source-partition', 'x-source-cluster'))")

    def be32(x: str) -> str:
        return f"right(lpad(hex(({x})::BIGINT), 16, '0'), 8)"

    def lp(b: str) -> str:
        return f"CASE WHEN {b} IS NULL THEN 'FFFFFFFF' ELSE {be32(f'octet_length({b})')} || hex({b}) END"

    return (f"{be32(partition)} || lpad(hex(({offset})::BIGINT), 16, '0') || lpad(hex(ts_ms::BIGINT), 16, '0') || "
            f"{lp('key')} || {lp('value')} || {be32(f'len({hs})')} || "
            f"coalesce(array_to_string(list_transform({hs}, lambda h: {lp('encode(h.key)')} || {lp('h.value')}), ''), '')")


def day_buckets_sql(source: str, keys: str = 'topic, "partition"', order: str = '"offset"',
                    partition: str = '"partition"', offset: str = '"offset"', first_last: str = '"offset"') -> str:
    """DuckDB: day buckets of the rows of ``source`` grouped by ``keys`` and day."""
    return f"""
SELECT {keys}, CAST(to_days(CAST(floor(ts_ms / 86400000) AS INTEGER)) + DATE '1970-01-01' AS DATE) AS day,
  count(*) AS count, min(ts_ms) AS min_ts, max(ts_ms) AS max_ts, min({first_last}) AS first_offset,
  max({first_last}) AS last_offset,
  sha256(unhex(string_agg({canonical_hex_sql(partition, offset)}, '' ORDER BY {order}))) AS sha256
FROM ({source}) GROUP BY {keys}, CAST(floor(ts_ms / 86400000) AS INTEGER)"""


BASELINE_RECORDS_SQL = """
SELECT l.* FROM (SELECT DISTINCT * FROM log_records) l JOIN (
  SELECT DISTINCT topic, "partition", log_start, high_watermark FROM (
    SELECT *, min(observed_at) OVER (PARTITION BY topic, "partition") AS first_at FROM partition_offsets)
  WHERE observed_at = first_at) r USING (topic, "partition")
WHERE l."offset" >= r.log_start AND l."offset" < r.high_watermark"""

DAY_FINGERPRINTS_SQL = day_buckets_sql(BASELINE_RECORDS_SQL)

WHOLE_LOG_DAY_FINGERPRINTS_SQL = (
    "SELECT topic, \"partition\", day, count, first_offset, last_offset, sha256 FROM ("
    + day_buckets_sql("SELECT DISTINCT * FROM log_records") + ")")


def baseline_checks(spark: SparkSession, folder: str, now: int = 1_767_225_600_000, out_dir: str | None = None) -> DataFrame:
    """All baseline gates, one row per gate and topic partition: watermarks stable between the
    readings, count equals high minus low, offsets contiguous, CreateTime only, every value
    framed, closed segments agree with the broker's time index, nothing stamped after ``now``.
    Written under ``out_dir`` and returned from the written rows."""
    from offsetvault.operators.profile import late_records, partition_profile, segment_stats

    t = Tables(spark, folder)
    first = reading(t.partition_offsets, "earliest")
    last = reading(t.partition_offsets, "latest").select(*TP, F.col("high_watermark").alias("hw1"))
    prof = partition_profile(t.log_records, first).join(first.select(*TP, "high_watermark"), TP).join(last, TP, "left")
    seg = (segment_stats(t.log_records, reading(t.broker_segments, "earliest"))
           .groupBy(*TP).agg(F.count_if(~F.col("index_ok")).alias("index_bad")))
    future = (late_records(t.log_records, now).filter(F.col("kind") == "future")
              .groupBy(*TP).agg(F.count("*").alias("future")))
    p = prof.join(seg, TP, "left").join(future, TP, "left")

    def gate(name: str, ok, detail) -> DataFrame:
        return p.select(F.lit("baseline").alias("phase"), F.lit(name).alias("gate"), *TP,
                        F.coalesce(ok, F.lit(False)).alias("passed"), detail.alias("detail"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    rows = [
        gate("watermarks_stable", F.col("high_watermark") == F.col("hw1"),
             F.format_string("high watermark %d then %d", "high_watermark", F.coalesce("hw1", F.lit(-1)))),
        gate("count_matches", F.col("count_ok"), F.format_string("%d records", "count")),
        gate("contiguous", F.col("breaks") == 0, F.format_string("%d offset breaks", "breaks")),
        gate("create_time", F.col("not_create_time") == 0, F.format_string("%d not CreateTime", "not_create_time")),
        gate("framing", F.col("bad_magic") == 0, F.format_string("%d values without a schema frame", "bad_magic")),
        gate("time_index", z("index_bad") == 0, F.format_string("%d closed segments disagree", z("index_bad"))),
        gate("nothing_in_future", z("future") == 0, F.format_string("%d records after now", z("future"))),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    target = out_dir or fresh_dir(spark, "baseline-gates")
    out.write.mode("errorifexists").parquet(f"{target}/gates")
    return spark.read.parquet(f"{target}/gates")
