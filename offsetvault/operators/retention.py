"""Retention: which broker segments a setting deletes, what that costs, and who it affects.

Segment and watermark tables hold one row per segment or partition per reading, so windows by
topic partition run over metadata, never over records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offsetvault.operators.archive import manifest_rows
from offsetvault.operators.readings import TP, distinct_log

#: The limit of a segment that no retention deletes.
NEVER_MS = -(1 << 63)
PLAN_COLUMNS = ["topic", "partition", "base_offset", "deleted"]


def retention_limits(segments: DataFrame, offsets: DataFrame, now: int) -> DataFrame:
    """Adds ``limit_ms`` to each segment of one reading: a retention below it deletes the segment.

    A segment can go when its indexed max time is known and older than the retention, its end (the next base, or the
    high watermark for the last) is within the high watermark, and it is not an empty last segment. Deletion stops at the
    first segment that stays, so the limit is the lowest age up to the segment, and one future timestamp keeps every
    later segment.
    """
    w = Window.partitionBy(*TP).orderBy("base_offset")
    seg = (segments.select(*TP, "base_offset", "log_bytes", "index_max_ts").dropDuplicates()
           .join(F.broadcast(offsets.select(*TP, "log_start", "high_watermark")), TP, "left")
           .withColumn("_next", F.lead("base_offset").over(w)))
    end = F.coalesce(F.col("_next"), F.col("high_watermark"))
    empty_last = F.col("_next").isNull() & (F.col("base_offset") >= F.col("high_watermark"))
    can_go = F.col("index_max_ts").isNotNull() & (end <= F.col("high_watermark")) & ~F.coalesce(empty_last, F.lit(False))
    age = F.when(can_go, F.lit(now) - F.col("index_max_ts")).otherwise(F.lit(NEVER_MS))
    return (seg.withColumn("limit_ms", F.min(age).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next_base", end)
            .drop("_next"))


def retention_plan(segments: DataFrame, offsets: DataFrame, now: int, retention_ms: int) -> DataFrame:
    """Per segment of one reading whether retention deletes it (see ``retention_limits``)."""
    limits = retention_limits(segments, offsets, now)
    return limits.withColumn("deleted", F.col("limit_ms") > F.lit(retention_ms)).drop("limit_ms")


def retention_stages(limits: DataFrame, live: DataFrame, segments: DataFrame, ranges: DataFrame,
                     stages_ms: list[int]) -> tuple[DataFrame, DataFrame]:
    """Lower retention step by step: what each stage frees and whom it newly cuts off.

    ``stages_ms`` descend; ``segments`` and ``ranges`` are those of the backups that must cover the deletions. One pass
    over ``limits`` gives each segment the first stage that deletes it. Returns (topic, stage, removed_bytes, kept_bytes,
    groups_hit, covered), with stage counting from 0, and the groups: (topic, stage, group_id).
    """
    count = len(stages_ms)
    first = F.lit(count)
    for n, retention in reversed(list(enumerate(stages_ms))):
        first = F.when(F.col("limit_ms") > F.lit(retention), n).otherwise(first)
    seg = limits.withColumn("_first", first)
    # Per partition and stage: the first base that is kept then.
    starts = [F.coalesce(F.min(F.when(F.col("_first") > n, F.col("base_offset"))), F.first("high_watermark")).alias(f"_start{n}") for n in range(count)]
    sizes = [F.coalesce(F.sum(F.when(F.col("_first") == n, F.col("log_bytes"))), F.lit(0)).alias(f"_bytes{n}") for n in range(count + 1)]
    parts = seg.groupBy(*TP).agg(F.first("log_start").alias("log_start"), F.min("_first").alias("_from"), *starts, *sizes)
    stage = F.explode(F.array(*[F.struct(
        F.lit(n).alias("stage"), F.col(f"_start{n}").alias("new_start"), F.col(f"_bytes{n}").alias("removed"),
        sum((F.col(f"_bytes{m}") for m in range(n + 1, count + 1)), F.lit(0)).alias("kept")) for n in range(count)]))
    per = parts.select(*TP, "log_start", "_from", stage.alias("s")).select(*TP, "log_start", "_from", "s.*")

    held = manifest_span(segments, ranges)
    safe = (F.col("_from") > F.col("stage")) | F.coalesce(
        (F.col("archived_from") <= F.col("log_start")) & (F.col("archived_to") >= F.col("new_start") - 1) & ~F.col("has_gap"), F.lit(False))
    totals = per.join(F.broadcast(held), TP, "left").groupBy("topic", "stage").agg(
        F.sum("removed").cast("long").alias("removed_bytes"), F.sum("kept").cast("long").alias("kept_bytes"), F.bool_and(safe).alias("covered"))
    groups = (live.filter("committed >= 0").join(F.broadcast(per.select(*TP, "stage", "new_start")), TP).filter(F.col("committed") < F.col("new_start"))
              .groupBy("topic", "group_id").agg(F.min("stage").alias("stage")))
    hit = groups.groupBy("topic", "stage").agg(F.count("*").alias("_hit"))
    result = (totals.join(hit, ["topic", "stage"], "left")
              .select("topic", "stage", "removed_bytes", "kept_bytes", F.coalesce("_hit", F.lit(0)).cast("long").alias("groups_hit"), "covered"))
    return result, groups.select("topic", "stage", "group_id")


def manifest_span(segments: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per partition: the archived offsets' ends, and whether a gap is recorded."""
    gaps = ranges.filter(F.col("kind") == "gap").select(*TP).distinct().withColumn("_gap", F.lit(True))
    return (segments.groupBy(*TP).agg(F.min("start_offset").alias("archived_from"), F.max("end_offset").alias("archived_to"))
            .join(gaps, TP, "left").withColumn("has_gap", F.coalesce("_gap", F.lit(False))).drop("_gap"))


def predicted_starts(plan: DataFrame) -> DataFrame:
    """Per partition: log start after retention (first kept base, else the high watermark)."""
    return plan.groupBy(*TP).agg(
        F.coalesce(F.min(F.when(~F.col("deleted"), F.col("base_offset"))),
                   F.first("high_watermark")).alias("predicted_log_start"),
        F.first("log_start").alias("log_start"), F.first("high_watermark").alias("high_watermark"))


def ambiguous_segments(segments: DataFrame, now: int, retention_ms: int, margin_ms: int) -> DataFrame:
    """Segments whose fate depends on when the broker checks, with how long to wait."""
    amb = (segments.select(*TP, "base_offset", "index_max_ts").dropDuplicates()
           .filter(F.col("index_max_ts").isNotNull()
                   & (F.abs(F.lit(now) - F.col("index_max_ts") - F.lit(retention_ms)) <= F.lit(margin_ms)))
           .withColumn("wait_ms", F.col("index_max_ts") + F.lit(retention_ms + margin_ms - now)))
    return amb.select(*TP, "base_offset", "wait_ms",
                      F.max("wait_ms").over(Window.partitionBy("topic")).alias("max_wait_ms"))


def retention_forecast(plan: DataFrame, log: DataFrame) -> DataFrame:
    """Per partition and per topic: new log start, segments, bytes and records deleted and kept.

    One pass over the log: each record is compared with its partition's bounds (one row per
    partition, broadcast): deleted records lie in ``[first base, new log start)``, records of
    kept segments in ``[first kept base, end of the last kept segment)``.
    """
    starts = predicted_starts(plan)
    bounds = plan.groupBy(*TP).agg(
        F.min("base_offset").alias("_first_base"),
        F.min(F.when(~F.col("deleted"), F.col("base_offset"))).alias("_k0"),
        F.max(F.when(~F.col("deleted"), F.col("next_base"))).alias("_k1"),
        F.count_if("deleted").alias("deleted_segments"), F.count_if(~F.col("deleted")).alias("kept_segments"),
        F.coalesce(F.sum(F.when(F.col("deleted"), F.col("log_bytes"))), F.lit(0)).alias("deleted_bytes"),
        F.max(F.when(F.col("deleted"), F.col("index_max_ts"))).alias("newest_deleted_ts"))
    bounds = bounds.join(starts.select(*TP, "predicted_log_start"), TP)
    o = F.col("offset")
    counts = (distinct_log(log).join(F.broadcast(bounds.select(*TP, "_first_base", "_k0", "_k1", "predicted_log_start")), TP)
              .groupBy(*TP).agg(
                  F.count_if((o >= F.col("_first_base")) & (o < F.col("predicted_log_start"))).alias("deleted_records"),
                  F.count_if((o >= F.col("_k0")) & (o < F.col("_k1"))).alias("_kept_held")))
    per = (bounds.join(counts, TP, "left")
           .select(*TP, F.col("predicted_log_start").alias("new_log_start"), "deleted_segments", "kept_segments",
                   "deleted_bytes", F.coalesce("deleted_records", F.lit(0)).alias("deleted_records"),
                   "newest_deleted_ts", (F.coalesce("_kept_held", F.lit(0)) == 0).alias("emptied")))
    topic = per.groupBy("topic").agg(
        F.sum("deleted_segments").alias("deleted_segments"), F.sum("kept_segments").alias("kept_segments"),
        F.sum("deleted_bytes").alias("deleted_bytes"), F.sum("deleted_records").alias("deleted_records"),
        F.max("newest_deleted_ts").alias("newest_deleted_ts"), F.bool_and("emptied").alias("emptied"))
    topic = topic.select("topic", F.lit(None).cast("int").alias("partition"),
                         F.lit(None).cast("long").alias("new_log_start"), "deleted_segments", "kept_segments",
                         "deleted_bytes", "deleted_records", "newest_deleted_ts", "emptied")
    return per.unionByName(topic).select(
        "topic", "partition", "new_log_start", F.col("deleted_segments").cast("long"),
        F.col("kept_segments").cast("long"), F.col("deleted_bytes").cast("long"),
        F.col("deleted_records").cast("long"), "newest_deleted_ts", "emptied")


def latest_live(groups: DataFrame) -> DataFrame:
    """The latest 'live' committed offset per group and topic partition."""
    live = groups.filter(F.col("source") == "live")
    w = Window.partitionBy("group_id", *TP)
    return (live.withColumn("_m", F.max("observed_at").over(w)).filter(F.col("observed_at") == F.col("_m"))
            .select("group_id", *TP, "committed").dropDuplicates())


def consumer_impact(live: DataFrame, starts: DataFrame, acknowledged: list[str]) -> DataFrame:
    """Groups whose committed position retention would delete, and whether each was acknowledged."""
    ack = F.col("group_id").isin(acknowledged) if acknowledged else F.lit(False)
    return (live.join(F.broadcast(starts.select(*TP, "predicted_log_start")), TP)
            .filter((F.col("committed") >= 0) & (F.col("committed") < F.col("predicted_log_start")))
            .select("group_id", *TP, "committed", "predicted_log_start",
                    (F.col("predicted_log_start") - F.col("committed")).alias("records_lost"),
                    ack.alias("acknowledged")))


def consumer_lag(live: DataFrame, offsets: DataFrame) -> DataFrame:
    """Lag behind the high watermark and whether resuming falls before the log start."""
    c = F.col("committed")
    return (live.join(F.broadcast(offsets.select(*TP, "log_start", "high_watermark")), TP)
            .select("group_id", *TP, "committed",
                    F.when(c >= 0, F.col("high_watermark") - c).alias("lag"),
                    ((c >= 0) & (c < F.col("log_start"))).alias("out_of_range"),
                    (c < 0).alias("no_commit")))


def retention_check(plan: DataFrame, after_offsets: DataFrame, before_segments: DataFrame,
                    after_segments: DataFrame) -> DataFrame:
    """Compare what retention did (the after reading) with the plan made from the before reading."""
    starts = predicted_starts(plan)
    pred = plan.groupBy(*TP).agg(
        F.coalesce(F.sum(F.when(F.col("deleted"), F.col("log_bytes"))), F.lit(0)).alias("predicted_bytes"),
        F.array_sort(F.collect_list(F.when(~F.col("deleted"), F.col("base_offset")))).alias("_survivors"))
    after_bases = after_segments.select(*TP, "base_offset").dropDuplicates()
    gone = (before_segments.select(*TP, "base_offset", "log_bytes").dropDuplicates()
            .join(after_bases, TP + ["base_offset"], "left_anti")
            .groupBy(*TP).agg(F.sum("log_bytes").alias("_gone")))
    kept = after_bases.groupBy(*TP).agg(F.array_sort(F.collect_list("base_offset")).alias("_after"))
    obs = after_offsets.select(*TP, F.col("log_start").alias("observed_log_start"))
    out = (starts.join(pred, TP).join(obs, TP, "left").join(gone, TP, "left").join(kept, TP, "left")
           .withColumn("observed_bytes", F.coalesce("_gone", F.lit(0)).cast("long")))
    matches = (F.coalesce(F.col("predicted_log_start") == F.col("observed_log_start"), F.lit(False))
               & (F.col("predicted_bytes") == F.col("observed_bytes"))
               & (F.coalesce(F.col("_after"), F.array().cast("array<long>")) == F.col("_survivors")))
    return out.select(*TP, "predicted_log_start", "observed_log_start", F.col("predicted_bytes").cast("long"),
                      "observed_bytes", matches.alias("matches"))


def compare_group_snapshot(groups: DataFrame) -> DataFrame:
    """Snapshot offsets against the latest live reading, ignoring negative offsets (no commit)
    and so groups left empty; one row per position on one side only or with another offset."""
    snap = (groups.filter((F.col("source") == "snapshot") & (F.col("committed") >= 0))
            .select("group_id", *TP, F.col("committed").alias("snapshot_offset")).dropDuplicates())
    live_rows = groups.filter(F.col("source") == "live")
    last = live_rows.agg(F.max("observed_at").alias("_m"))
    live = (live_rows.join(F.broadcast(last), F.col("observed_at") == F.col("_m"))
            .filter(F.col("committed") >= 0)
            .select("group_id", *TP, F.col("committed").alias("live_offset")).dropDuplicates())
    j = snap.join(live, ["group_id", *TP], "full_outer")
    return j.filter(~F.col("snapshot_offset").eqNullSafe(F.col("live_offset")))


def required_group_gate(groups: DataFrame, required: str) -> DataFrame:
    """Gate row: the required group is in the snapshot."""
    n = groups.filter((F.col("source") == "snapshot") & (F.col("group_id") == required)).agg(F.count("*").alias("n"))
    return n.select(F.lit("backup").alias("phase"), F.lit("group_snapshot_has_required").alias("name"),
                    (F.col("n") > 0).alias("passed"), F.format_string(f"{required}: %d positions", "n").alias("detail"))


def unchanged_topics(offsets: DataFrame, segments: DataFrame) -> DataFrame:
    """Per topic: whether the earliest and the latest reading hold the same partitions, watermarks and segments."""
    def same(readings: DataFrame, columns: list[str], name: str) -> DataFrame:
        first, last = readings.agg(F.min("observed_at"), F.max("observed_at")).first()
        seen = F.col("observed_at")
        return (readings.filter((seen == F.lit(first)) | (seen == F.lit(last))).groupBy(*TP, *columns)
                .agg((F.bool_or(seen == F.lit(first)) & F.bool_or(seen == F.lit(last))).alias("_both"))
                .groupBy("topic").agg(F.bool_and("_both").alias(name)))

    marks = same(offsets, ["log_start", "high_watermark"], "_marks")
    files = same(segments, ["base_offset", "log_bytes"], "_files")
    return marks.join(files, "topic", "left").select("topic", (F.col("_marks") & F.coalesce("_files", F.lit(True))).alias("unchanged"))


def preflight_gates(segments: DataFrame, objects: DataFrame, unchanged: DataFrame, log: DataFrame, now: int, retention_ms: int,
                    margin_ms: int) -> DataFrame:
    """What must hold for a topic's archive and its newest data before retention is lowered, one row per topic and gate.

    anchor_intact: primary and replica hold the same manifest document. sealed_copy: the replica holds every segment with the
    manifest's hash and size, locked beyond ``now``. unchanged: nothing moved since the first reading; a topic without readings
    fails. newest_survives: the newest record not after ``now`` outlives the new retention by more than the margin.
    """
    seg = manifest_rows(segments)
    named = seg.select("backup_id", "topic").distinct()
    anchors = objects.filter(F.col("object_key").endswith("/manifest.json") & F.col("bucket").isin("primary", "replica")).distinct()
    anchor = (anchors.groupBy(F.substring_index("object_key", "/manifest.json", 1).alias("backup_id"))
              .agg((F.countDistinct("bucket") == 2).alias("_two"), (F.countDistinct("sha256", "size_bytes") == 1).alias("_same"))
              .select("backup_id", (F.col("_two") & F.col("_same")).alias("anchor_intact")))
    copy = objects.filter(F.col("bucket") == "replica").dropDuplicates(["object_key"]).select(
        "object_key", F.col("sha256").alias("_sha"), "size_bytes", "lock_mode", "retain_until")
    sound = ((F.lower("_sha") == F.lower("sha256")) & (F.coalesce("compressed_size", "size_bytes") == F.col("size_bytes"))
             & (F.col("lock_mode") == "COMPLIANCE") & (F.unix_millis("retain_until") > F.lit(now)))
    sealed = (seg.join(copy, "object_key", "left").groupBy("backup_id", "topic")
              .agg(F.bool_and(F.coalesce(sound, F.lit(False))).alias("sealed_copy")))
    newest = (log.filter(F.col("ts_ms") <= now).groupBy("topic")
              .agg((F.max("ts_ms") > F.lit(now - retention_ms + margin_ms)).alias("newest_survives")))
    wide = (named.join(anchor, "backup_id", "left").join(sealed, ["backup_id", "topic"], "left").join(unchanged, "topic", "left")
            .join(newest, "topic", "left").na.fill(False))
    return wide.unpivot(["backup_id", "topic"], ["anchor_intact", "sealed_copy", "unchanged", "newest_survives"], "gate", "passed")
