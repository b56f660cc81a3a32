"""Archive manifests: coverage, continuity, object checks, pruning plans and costs.

Manifests have one row per stored segment object, so these operators run over metadata. Where
they need the records a segment holds, they join the log through offset bins (see ``bins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offsetvault.functions.records import day_number
from offsetvault.operators import bins
from offsetvault.operators.readings import TP, distinct_log

BK = ["backup_id", "topic", "partition"]


def manifest_rows(segments: DataFrame) -> DataFrame:
    """Archive segment rows, one per object key (exact copies once when keys are not carried)."""
    if "object_key" in segments.columns:
        return segments.dropDuplicates(["object_key"])
    return segments.dropDuplicates()


def segment_records(log: DataFrame, segments: DataFrame, columns: list[str], keep_bin: bool = False) -> DataFrame:
    """Each de-duplicated log record joined to every archive segment whose offset range holds it."""
    recs = bins.binned(log, bins.DEFAULT_WIDTH, columns)
    return bins.members(recs, manifest_rows(segments), "start_offset", "end_offset", keep_bin=keep_bin)


def with_record_columns(placed: DataFrame, log: DataFrame, columns: list[str], offset: str = "offset") -> DataFrame:
    """Adds ``columns`` of the log's records to rows that name them by topic, partition and ``offset``.

    Whatever finds, selects or numbers records can so work on narrow rows first; their values are shuffled once, here.
    """
    return placed.join(distinct_log(log, columns).withColumnRenamed("offset", offset), [*TP, offset])


def backup_partitions(topics: DataFrame, offsets: DataFrame) -> DataFrame:
    """Topic partitions of a reading that each backup names, with their readable range."""
    named = topics.select("backup_id", "topic").dropDuplicates()
    return named.join(offsets.select(*TP, "log_start", "high_watermark"), "topic")


def uncovered_ranges(segments: DataFrame, expected: DataFrame) -> DataFrame:
    """Inclusive offset ranges of ``[lo, hi]`` per backup partition that no segment covers.

    ``expected`` has backup_id, topic, partition, lo, hi. Reports the range before the first
    segment, between segments (start > previous end + 1) and after the last.
    """
    seg = manifest_rows(segments).select(*BK, "start_offset", "end_offset")
    w = Window.partitionBy(*BK).orderBy("start_offset", "end_offset")
    inner = (seg.withColumn("_prev_end", F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .filter(F.col("start_offset") > F.col("_prev_end") + 1)
             .select(*BK, (F.col("_prev_end") + 1).alias("start_offset"), (F.col("start_offset") - 1).alias("end_offset")))
    span = seg.groupBy(*BK).agg(F.min("start_offset").alias("_first"), F.max("end_offset").alias("_last"))
    e = expected.join(span, BK, "left")
    empty = e.filter(F.col("_first").isNull() & (F.col("hi") >= F.col("lo"))).select(
        *BK, F.col("lo").alias("start_offset"), F.col("hi").alias("end_offset"))
    before = e.filter(F.col("_first") > F.col("lo")).select(
        *BK, F.col("lo").alias("start_offset"), F.least(F.col("_first") - 1, F.col("hi")).alias("end_offset"))
    after = e.filter(F.col("_last") < F.col("hi")).select(
        *BK, F.greatest(F.col("_last") + 1, F.col("lo")).alias("start_offset"), F.col("hi").alias("end_offset"))
    inner = inner.join(expected.select(*BK), BK, "left_semi")
    return (empty.unionByName(before).unionByName(inner).unionByName(after)
            .filter(F.col("end_offset") >= F.col("start_offset")))


def manifest_continuity(segments: DataFrame, topics: DataFrame, offsets: DataFrame) -> DataFrame:
    """Uncovered ranges of each backup partition against ``[log_start, high_watermark - 1]``."""
    exp = backup_partitions(topics, offsets).select(
        *BK, F.col("log_start").alias("lo"), (F.col("high_watermark") - 1).alias("hi"))
    return uncovered_ranges(segments, exp)


def held_in_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count of de-duplicated log records inside each backup's ranges, per backup partition."""
    near = bins.in_hull(log.select(*TP, "offset"), ranges, TP, "offset", "start_offset", "end_offset")
    recs = bins.binned(near, bins.DEFAULT_WIDTH, [])
    return (bins.members(recs, ranges.select(*BK, "start_offset", "end_offset"), "start_offset", "end_offset")
            .groupBy(*BK).agg(F.count("*").alias("records")))


def archive_covers(segments: DataFrame, ranges: DataFrame, first: DataFrame, last: DataFrame) -> DataFrame:
    """Whether each backup partition spans the live range and every offset retention deleted."""
    seg = manifest_rows(segments)
    span = seg.groupBy(*BK).agg(F.min("start_offset").alias("archived_from"), F.max("end_offset").alias("archived_to"))
    gaps = (ranges.dropDuplicates().filter(F.col("kind") == "gap").groupBy(*BK).agg(F.count("*").alias("gap_rows")))
    f = first.select(*TP, "log_start", "high_watermark")
    l = last.select(*TP, F.col("log_start").alias("later_start"))
    out = (span.join(f, TP, "left").join(l, TP, "left").join(gaps, BK, "left")
           .withColumn("gap_rows", F.coalesce("gap_rows", F.lit(0)).cast("long")))
    live = ((F.col("archived_from") <= F.col("log_start")) & (F.col("archived_to") >= F.col("high_watermark") - 1)
            & (F.col("gap_rows") == 0))
    deleted_empty = F.coalesce(F.col("later_start"), F.col("log_start")) <= F.col("log_start")
    deleted = deleted_empty | ((F.col("archived_from") <= F.col("log_start")) & (F.col("gap_rows") == 0))
    return out.select(*BK, "archived_from", "archived_to", "gap_rows",
                      F.coalesce(live, F.lit(False)).alias("live_covered"),
                      F.coalesce(deleted, F.lit(False)).alias("deleted_covered"))


def archive_coverage(segments: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per backup partition and per backup: offset and time span, records, bytes, gap and pruned ranges."""
    seg = manifest_rows(segments)
    rng = ranges.dropDuplicates()
    kinds = rng.groupBy(*BK).agg(F.count_if(F.col("kind") == "gap").alias("gaps"),
                                 F.count_if(F.col("kind") == "pruned").alias("pruned"))

    def figures(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("start_offset").alias("first_offset"), F.max("end_offset").alias("last_offset"),
            F.min("start_timestamp").alias("first_ts"), F.max("end_timestamp").alias("last_ts"),
            F.count("*").alias("segments"), F.sum("record_count").alias("records"),
            F.sum("compressed_size").alias("compressed"))

    keys = seg.select(*BK).union(rng.select(*BK)).distinct()
    per = (keys.join(figures(seg, BK), BK, "left").join(kinds, BK, "left")
           .select(*BK, "first_offset", "last_offset", "first_ts", "last_ts",
                   F.coalesce("segments", F.lit(0)).alias("segments"), "records", "compressed",
                   F.coalesce("gaps", F.lit(0)).alias("gaps"), F.coalesce("pruned", F.lit(0)).alias("pruned")))
    tot_kinds = kinds.groupBy("backup_id").agg(F.sum("gaps").alias("gaps"), F.sum("pruned").alias("pruned"))
    backups = keys.select("backup_id").distinct()
    total = (backups.join(figures(seg, ["backup_id"]), "backup_id", "left").join(tot_kinds, "backup_id", "left")
             .select("backup_id", F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                     "first_offset", "last_offset", "first_ts", "last_ts",
                     F.coalesce("segments", F.lit(0)).alias("segments"), "records", "compressed",
                     F.coalesce("gaps", F.lit(0)).alias("gaps"), F.coalesce("pruned", F.lit(0)).alias("pruned")))
    def cast(df: DataFrame) -> DataFrame:
        return df.select(*BK, *[F.col(c).cast("long") for c in
                                ("first_offset", "last_offset", "first_ts", "last_ts", "segments",
                                 "records", "compressed", "gaps", "pruned")])

    return cast(per).unionByName(cast(total))


def manifest_summary(segments: DataFrame) -> DataFrame:
    """Per backup and topic: segments, records, bytes and compression ratio (3 places, half-even)."""
    seg = manifest_rows(segments)
    s = seg.groupBy("backup_id", "topic").agg(
        F.count("*").alias("segments"), F.sum("record_count").alias("records"),
        F.sum("uncompressed_size").alias("uncompressed"), F.sum("compressed_size").alias("compressed"))
    ratio = F.bround(F.col("uncompressed") / F.greatest(F.coalesce("compressed", F.lit(0)), F.lit(1)), 3)
    return s.select("backup_id", "topic", F.col("segments").cast("long"), F.col("records").cast("long"),
                    F.col("uncompressed").cast("long"), F.col("compressed").cast("long"),
                    ratio.cast("double").alias("ratio"))


def primary_objects(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("bucket") == "primary").dropDuplicates(["bucket", "object_key"])


def verify_objects(segments: DataFrame, objects: DataFrame) -> DataFrame:
    """Per manifest segment: the stored primary object's presence, hash and size."""
    seg = manifest_rows(segments).select("backup_id", "object_key", "sha256", "compressed_size")
    obj = primary_objects(objects).select("object_key", F.col("sha256").alias("_osha"),
                                          F.col("size_bytes").alias("_osize"), F.lit(True).alias("_present"))
    status = (F.when(F.col("_present").isNull(), "missing")
              .when(F.col("sha256").isNull(), "no_hash")
              .when(F.lower("sha256") != F.lower("_osha"), "hash_mismatch")
              .when(F.col("compressed_size").isNotNull() & (F.col("compressed_size") != F.col("_osize")), "size_mismatch")
              .otherwise("ok"))
    return seg.join(obj, "object_key", "left").select("backup_id", "object_key", status.alias("status"))


def validate_archive(segments: DataFrame, ranges: DataFrame, objects: DataFrame, topics: DataFrame) -> DataFrame:
    """Per backup: segments checked, valid, missing, corrupt, records, gaps, pruned, missing topics."""
    seg = manifest_rows(segments)
    obj = primary_objects(objects).select("object_key", F.col("sha256").alias("_osha"))
    checked = seg.join(obj, "object_key", "left").groupBy("backup_id").agg(
        F.count("*").alias("segments"),
        F.count_if(F.col("_osha").isNull()).alias("missing"),
        F.count_if(F.col("_osha").isNotNull() & (F.col("sha256").isNull() | (F.lower("sha256") != F.lower("_osha")))).alias("corrupt"),
        F.sum("record_count").alias("records"))
    rng = ranges.dropDuplicates().groupBy("backup_id").agg(
        F.count_if(F.col("kind") == "gap").alias("gaps"), F.count_if(F.col("kind") == "pruned").alias("pruned"))
    bt = topics.select("backup_id", "topic").dropDuplicates()
    missing_topics = (bt.join(seg.select("backup_id", "topic").distinct(), ["backup_id", "topic"], "left_anti")
                      .groupBy("backup_id").agg(F.count("*").alias("missing_topics")))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = (bt.select("backup_id").distinct().join(checked, "backup_id", "left").join(rng, "backup_id", "left")
           .join(missing_topics, "backup_id", "left")
           .select("backup_id", z("segments").alias("segments"), z("missing").alias("missing"),
                   z("corrupt").alias("corrupt"), z("records").alias("records"), z("gaps").alias("gaps"),
                   z("pruned").alias("pruned"), z("missing_topics").alias("missing_topics")))
    status = (F.when(F.col("missing") + F.col("corrupt") + F.col("missing_topics") > 0, "invalid")
              .when(F.col("gaps") > 0, "incomplete").otherwise("valid"))
    strict = ((F.col("missing") == 0) & (F.col("corrupt") == 0) & (F.col("gaps") == 0)
              & (F.col("missing_topics") == 0) & (F.col("pruned") == 0))
    return out.select("backup_id", "segments", (F.col("segments") - F.col("missing") - F.col("corrupt")).alias("valid"),
                      "missing", "corrupt", "records", "gaps", "pruned", "missing_topics",
                      status.alias("status"), strict.alias("strict_ok"))


def backup_prefix(key: Column) -> Column:
    return F.substring_index(key, "/", 1)


def seal_check(objects: DataFrame, now: int, mode: str = "COMPLIANCE") -> DataFrame:
    """Per primary object of each full backup: copied to the replica, identical, and locked past ``now``."""
    prim = (primary_objects(objects).filter(backup_prefix(F.col("object_key")).endswith("-full"))
            .select("object_key", "sha256", "size_bytes"))
    rep = (objects.filter(F.col("bucket") == "replica").dropDuplicates(["bucket", "object_key"])
           .select("object_key", F.col("sha256").alias("_rsha"), F.col("size_bytes").alias("_rsize"),
                   "lock_mode", "retain_until", F.lit(True).alias("_in")))
    j = prim.join(rep, "object_key", "left")
    inr = F.coalesce(F.col("_in"), F.lit(False))
    same = inr & F.coalesce((F.col("_rsha") == F.col("sha256")) & (F.col("_rsize") == F.col("size_bytes")), F.lit(False))
    locked = inr & F.coalesce((F.col("lock_mode") == F.lit(mode))
                              & (F.unix_millis(F.col("retain_until")) > F.lit(now)), F.lit(False))
    return j.select(backup_prefix(F.col("object_key")).alias("backup_id"), "object_key",
                    inr.alias("in_replica"), same.alias("same_content"), locked.alias("locked"))


def replica_copy_plan(objects: DataFrame) -> DataFrame:
    """Primary objects of full backups that the replica lacks: the only ones a seal copies."""
    prim = primary_objects(objects).filter(backup_prefix(F.col("object_key")).endswith("-full"))
    rep = objects.filter(F.col("bucket") == "replica").select("object_key")
    return prim.join(rep, "object_key", "left_anti").select("object_key", "size_bytes", "sha256")


def replica_copy_plans(objects: DataFrame, replicas: DataFrame) -> DataFrame:
    """For each replica, the primary objects of full backups that it lacks by key.

    Replicas are the bucket 'replica' of ``objects`` and every bucket of ``replicas``. Objects held with other content
    are left alone, as locked copies are never written twice.
    """
    held = objects.filter(F.col("bucket") == "replica").select("bucket", "object_key").union(replicas.select("bucket", "object_key"))
    names = sorted({"replica"} | {r["bucket"] for r in replicas.select("bucket").distinct().collect() if r["bucket"] is not None})
    holders = held.groupBy("object_key").agg(F.collect_set("bucket").alias("_in"))
    lacking = F.array_except(F.array(*map(F.lit, names)), F.coalesce("_in", F.array().cast("array<string>")))
    prim = primary_objects(objects).filter(backup_prefix(F.col("object_key")).endswith("-full"))
    return (prim.join(holders, "object_key", "left")
            .select(F.explode(lacking).alias("replica"), backup_prefix(F.col("object_key")).alias("backup_id"), "object_key",
                    "size_bytes", "sha256"))


def checksum_inventory(objects: DataFrame) -> DataFrame:
    """Replica objects against the primary's full-backup objects: added, removed or changed."""
    anchor = (primary_objects(objects).filter(backup_prefix(F.col("object_key")).endswith("-full"))
              .select("object_key", F.col("sha256").alias("a_sha"), F.col("size_bytes").alias("a_size")))
    cur = (objects.filter(F.col("bucket") == "replica").dropDuplicates(["bucket", "object_key"])
           .select("object_key", F.col("sha256").alias("c_sha"), F.col("size_bytes").alias("c_size"),
                   F.lit(True).alias("_c")))
    j = anchor.withColumn("_a", F.lit(True)).join(cur, "object_key", "full_outer")
    change = (F.when(F.col("_c").isNull(), "removed").when(F.col("_a").isNull(), "added")
              .when(~F.col("a_sha").eqNullSafe(F.col("c_sha")) | ~F.col("a_size").eqNullSafe(F.col("c_size")), "changed"))
    return j.select("object_key", change.alias("change")).filter(F.col("change").isNotNull())


def lock_coverage(objects: DataFrame, now: int, mode: str = "COMPLIANCE", bucket: str = "replica") -> DataFrame:
    """Objects of a bucket under ``mode`` lock until after ``now``; passes with at least one and none unlocked."""
    rows = objects.filter(F.col("bucket") == bucket).dropDuplicates(["bucket", "object_key"])
    locked = F.coalesce((F.col("lock_mode") == F.lit(mode)) & (F.unix_millis(F.col("retain_until")) > F.lit(now)), F.lit(False))
    agg = rows.agg(F.count("*").alias("objects"), F.count_if(locked).alias("locked"))
    return agg.select(F.lit(bucket).alias("bucket"), "objects", "locked",
                      (F.col("objects") - F.col("locked")).alias("unlocked"),
                      ((F.col("objects") > 0) & (F.col("objects") == F.col("locked"))).alias("passed"))


def captured_settings(topics: DataFrame) -> DataFrame:
    """Every setting of a topic in each of its archives, checked against the archives made before and after.

    'missing': both the nearest earlier and the nearest later archive that know the setting have it, this one doesn't.
    'differs': both have the same value, this one another. 'unconfirmed': absent, but known on one side only, so the topic may
    not have had it yet. Else 'ok'. The partition count is checked as a setting too, as restores recreate topics with it.
    """
    archives = topics.dropDuplicates(["backup_id", "topic"])
    count = F.struct(F.lit("partitions").alias("name"), F.col("original_partition_count").cast("string").alias("value"))
    held = (archives.select("backup_id", "topic", F.explode(F.concat("configurations", F.array(count))).alias("c"))
            .groupBy("backup_id", "topic", F.col("c.name").alias("name")).agg(F.max("c.value").alias("value")))
    every = archives.select("backup_id", "topic", "created_at").join(held.select("topic", "name").distinct(), "topic")
    by_time = Window.partitionBy("topic", "name").orderBy("created_at", "backup_id")
    before = F.last("value", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("value", ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing))
    both = F.col("value_before").isNotNull() & F.col("value_after").isNotNull()
    status = (F.when(F.col("value").isNull(), F.when(both, "missing").otherwise("unconfirmed"))
              .when(both & (F.col("value_before") == F.col("value_after")) & (F.col("value") != F.col("value_before")), "differs").otherwise("ok"))
    return (every.join(held, ["backup_id", "topic", "name"], "left").withColumns({"value_before": before, "value_after": after})
            .select("backup_id", "topic", "name", "value", "value_before", "value_after", status.alias("status")))


# Storage prices per tier as published: storage per GiB-month, writes and reads per 10,000
# requests, retrieval per GiB, and the minimum storage duration in days.
TIER_PRICES = [
    ("hot", 0.0208, 0.05, 0.004, 0.0, 0),
    ("cool", 0.0152, 0.10, 0.01, 0.01, 30),
    ("cold", 0.0036, 0.18, 0.10, 0.03, 90),
    ("archive", 0.00099, 0.10, 5.00, 0.02, 180),
]


def archive_cost(segments: DataFrame, tiers: list[tuple] = TIER_PRICES) -> DataFrame:
    """Per backup and tier: tiering, monthly, minimum-duration and read-back cost of its segments."""
    seg = manifest_rows(segments)
    size = seg.groupBy("backup_id").agg(
        F.count("*").alias("objects"),
        (F.coalesce(F.sum("compressed_size"), F.lit(0)) / F.lit(1024 ** 3)).alias("stored_gib"))
    price = F.array(*[F.struct(F.lit(n).alias("tier"), F.lit(float(st)).alias("store"), F.lit(float(w)).alias("write"),
                               F.lit(float(r)).alias("read"), F.lit(float(rt)).alias("retrieval"),
                               F.lit(d).alias("min_days"))
                      for n, st, w, r, rt, d in tiers])
    j = size.withColumn("p", F.explode(price)).select("backup_id", "objects", "stored_gib", "p.*")
    monthly = F.col("stored_gib") * F.col("store")
    return j.select(
        "backup_id", "tier", F.col("objects").cast("long"), F.col("stored_gib").cast("double"),
        F.when(F.col("tier") == "hot", F.lit(0.0)).otherwise(F.col("objects") * F.col("write") / 1e4).alias("tiering"),
        monthly.alias("monthly"), (monthly * F.col("min_days") / 30).alias("minimum"),
        (F.col("objects") * F.col("read") / 1e4 + F.col("stored_gib") * F.col("retrieval")).alias("read_back"))


def age_prune_plan(segments: DataFrame, cutoff: int, keep_segments: int) -> DataFrame:
    """Segments an age-based prune drops: the longest prefix per partition older than ``cutoff``,
    never touching the newest ``keep_segments``. Age is the upload time, else the last record's."""
    seg = manifest_rows(segments)
    w = Window.partitionBy(*BK).orderBy("start_offset")
    newest = Window.partitionBy(*BK).orderBy(F.col("start_offset").desc())
    age = F.coalesce(F.unix_millis(F.col("uploaded_at")), F.col("end_timestamp"))
    ok = (age < F.lit(cutoff)) & (F.row_number().over(newest) > F.lit(keep_segments))
    flagged = seg.withColumn("_ok", F.coalesce(ok, F.lit(False)).cast("int"))
    run = F.min("_ok").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flagged.withColumn("dropped", run == 1).filter("dropped").drop("_ok", "dropped")


def merge_ranges(dropped: DataFrame) -> DataFrame:
    """Gaps and islands: adjacent dropped segments (start = previous end + 1) become one range."""
    w = Window.partitionBy(*BK).orderBy("start_offset")
    new_island = F.coalesce(F.col("start_offset") != F.lag("end_offset").over(w) + 1, F.lit(True))
    islands = dropped.withColumn("_island", F.sum(new_island.cast("int")).over(w))
    return islands.groupBy(*BK, "_island").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"),
        F.count("*").alias("segments"), F.sum(F.coalesce("compressed_size", F.lit(0))).alias("bytes")
    ).select(*BK, "start_offset", "end_offset", F.col("segments").cast("long"), F.col("bytes").cast("long"))


def size_prune_plan(segments: DataFrame, keep_segments: int, cap: DataFrame | None = None) -> DataFrame:
    """Oldest segments dropped across partitions until a backup's stored bytes fit its cap.

    Order: running max of end_timestamp within the partition in offset order, then partition,
    then start offset. The newest ``keep_segments`` of each partition are never dropped. ``cap``
    gives max_total_bytes per backup_id; by default half of the backup's total. Bytes before a segment
    are summed within its day and carried from the days before, so no task orders a backup's whole manifest.
    """
    seg = manifest_rows(segments).withColumn("_size", F.coalesce("compressed_size", F.lit(0)))
    wp = Window.partitionBy(*BK).orderBy("start_offset")
    newest = Window.partitionBy(*BK).orderBy(F.col("start_offset").desc())
    seg = (seg.withColumn("_age", F.max("end_timestamp").over(wp.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("_cand", F.row_number().over(newest) > F.lit(keep_segments)))
    totals = seg.groupBy("backup_id").agg(F.sum("_size").alias("_total"))
    if cap is None:
        totals = totals.withColumn("_cap", F.col("_total") / 2)
    else:
        totals = totals.join(cap.select("backup_id", F.col("max_total_bytes").alias("_cap")), "backup_id")
    cand = seg.filter("_cand").join(totals, "backup_id")
    cand = cand.withColumn("_day", F.coalesce(day_number(F.col("_age")), F.lit(-(1 << 31))))
    earlier = Window.partitionBy("backup_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (cand.groupBy("backup_id", "_day").agg(F.sum("_size").alias("_sum"))
            .select("backup_id", "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry")))
    wo = (Window.partitionBy("backup_id", "_day").orderBy("_age", "partition", "start_offset", "topic")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_carry") + F.coalesce(F.col("_own"), F.lit(0))
    return (cand.withColumn("_own", F.sum("_size").over(wo)).join(days, ["backup_id", "_day"])
            .filter(F.col("_total") - before > F.col("_cap"))
            .drop("_size", "_age", "_cand", "_total", "_cap", "_day", "_own", "_carry"))


def backup_coverage(log: DataFrame, segments: DataFrame, ranges: DataFrame, topics: DataFrame,
                    offsets: DataFrame, sparse: str = "alarm") -> DataFrame:
    """Per backup partition of the reading: expected range, records left uncovered, overlaps, and offsets beyond the range.

    The expected range starts at the log start, or at the backup's own first offset for a
    backup taken from an instant ('-since'), and ends at the high watermark - 1. In topics with
    ``sparse`` in their name, offsets that the log never held (transaction markers) may be missing.
    """
    seg = manifest_rows(segments)
    first = seg.groupBy(*BK).agg(F.min("start_offset").alias("_first"), F.max("end_offset").alias("_last"))
    exp = (backup_partitions(topics, offsets).join(first, BK, "left")
           .select(*BK, F.when(F.col("backup_id").endswith("-since"), F.coalesce("_first", "log_start"))
                   .otherwise(F.col("log_start")).alias("lo"), (F.col("high_watermark") - 1).alias("hi"), "_first", "_last"))
    beyond = F.greatest(F.col("lo") - F.col("_first"), F.lit(0)) + F.greatest(F.col("_last") - F.col("hi"), F.lit(0))
    exp = exp.withColumn("beyond", F.coalesce(beyond, F.lit(0))).drop("_first", "_last")
    holes = uncovered_ranges(seg, exp)
    gaps = F.col("topic").contains(sparse)
    missing = holes.where(~gaps).groupBy(*BK).agg(F.sum(F.col("end_offset") - F.col("start_offset") + 1).alias("records"))
    lost = held_in_ranges(log, holes.where(gaps)).unionByName(missing)
    w = Window.partitionBy(*BK).orderBy("start_offset", "end_offset")
    overlaps = (seg.withColumn("_prev", F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1)))
                .groupBy(*BK).agg(F.count_if(F.col("start_offset") <= F.col("_prev")).alias("overlaps")))
    nranges = ranges.dropDuplicates().groupBy(*BK).agg(F.count("*").alias("ranges"))
    return (exp.join(lost, BK, "left").join(overlaps, BK, "left").join(nranges, BK, "left")
            .select(*BK, "lo", "hi", F.coalesce("records", F.lit(0)).alias("uncovered_records"),
                    F.coalesce("overlaps", F.lit(0)).alias("overlaps"), F.coalesce("ranges", F.lit(0)).alias("ranges"), "beyond"))


def backup_gates(coverage: DataFrame, segments: DataFrame, objects: DataFrame, topics: DataFrame,
                 offsets: DataFrame, groups: DataFrame) -> DataFrame:
    """Hash-only checks per backup: coverage, captured configuration, stored objects, group snapshot."""
    backups = topics.select("backup_id").distinct()
    cov = coverage.groupBy("backup_id").agg(
        F.bool_and((F.col("uncovered_records") == 0) & (F.col("overlaps") == 0) & (F.col("ranges") == 0) & (F.col("beyond") == 0)).alias("ok"),
        F.sum("uncovered_records").alias("n"), F.sum("ranges").alias("r"))
    g_cov = backups.join(cov, "backup_id", "left").select(
        "backup_id", F.lit("coverage").alias("gate"), F.coalesce("ok", F.lit(False)).alias("passed"),
        F.format_string("%d records uncovered, %d recorded ranges", F.coalesce("n", F.lit(0)),
                        F.coalesce("r", F.lit(0))).alias("detail"))
    parts = offsets.groupBy("topic").agg(F.countDistinct("partition").alias("_n"))
    retention = F.filter("configurations", lambda c: c["name"] == "retention.ms")
    cfg = (topics.dropDuplicates(["backup_id", "topic"]).join(parts, "topic", "left")
           .withColumn("_ok", F.coalesce((F.element_at(retention, -1)["value"] == "-1")
                                         & (F.col("original_partition_count") == F.col("_n")), F.lit(False)))
           .groupBy("backup_id").agg(F.bool_and("_ok").alias("passed"), F.count_if(~F.col("_ok")).alias("bad")))
    g_cfg = cfg.select("backup_id", F.lit("config").alias("gate"), "passed",
                       F.format_string("%d topics without retention.ms -1 or with another partition count", "bad").alias("detail"))
    status = verify_objects(segments, objects)
    obj = status.groupBy("backup_id").agg(F.count_if(F.col("status") != "ok").alias("bad"), F.count("*").alias("n"))
    g_obj = backups.join(obj, "backup_id", "left").select(
        "backup_id", F.lit("objects").alias("gate"), (F.coalesce("bad", F.lit(0)) == 0).alias("passed"),
        F.format_string("%d of %d objects missing or different", F.coalesce("bad", F.lit(0)),
                        F.coalesce("n", F.lit(0))).alias("detail"))
    snap = groups.filter(F.col("source") == "snapshot").select("topic").distinct()
    has_snap = topics.select("backup_id", "topic").distinct().join(snap, "topic", "left_semi").select("backup_id").distinct()
    g_grp = (backups.join(has_snap.withColumn("_s", F.lit(True)), "backup_id", "left")
             .select("backup_id", F.lit("groups").alias("gate"),
                     (F.col("backup_id").endswith("-full") & F.coalesce("_s", F.lit(False))).alias("passed"),
                     F.lit("consumer group snapshot taken with a full backup").alias("detail")))
    return g_cov.unionByName(g_cfg).unionByName(g_obj).unionByName(g_grp)


def manifest_documents(topics: DataFrame, segments: DataFrame, ranges: DataFrame) -> DataFrame:
    """One JSON manifest per backup, assembled level by level (partition, topic, backup) so no
    step collects more than one level's children."""
    seg = manifest_rows(segments)
    rng = ranges.dropDuplicates()
    s = seg.groupBy(*BK).agg(F.array_sort(F.collect_list(F.struct(
        "start_offset", F.col("object_key").alias("key"), "end_offset", "record_count", "start_timestamp",
        "end_timestamp", "uncompressed_size", "compressed_size"))).alias("segments"))
    gaps = rng.filter(F.col("kind") == "gap").groupBy(*BK).agg(F.array_sort(F.collect_list(F.struct(
        "start_offset", "end_offset", "reason"))).alias("gaps"))
    pruned = rng.filter(F.col("kind") == "pruned").groupBy(*BK).agg(F.array_sort(F.collect_list(F.struct(
        "start_offset", "end_offset", "segments", "bytes", "cutoff_timestamp"))).alias("pruned"))
    empty = F.array()
    parts = (seg.select(*BK).union(rng.select(*BK)).distinct()
             .join(s, BK, "left").join(gaps, BK, "left").join(pruned, BK, "left")
             .select("backup_id", "topic", F.struct(
                 F.col("partition").alias("partition_id"),
                 F.coalesce("segments", empty.cast(s.schema["segments"].dataType)).alias("segments"),
                 F.coalesce("gaps", empty.cast(gaps.schema["gaps"].dataType)).alias("gaps"),
                 F.coalesce("pruned", empty.cast(pruned.schema["pruned"].dataType)).alias("pruned")).alias("p")))
    per_topic = parts.groupBy("backup_id", "topic").agg(F.array_sort(F.collect_list("p")).alias("partitions"))
    t = topics.dropDuplicates(["backup_id", "topic"])
    tdoc = (t.join(per_topic, ["backup_id", "topic"], "left")
            .select("backup_id", "created_at", F.struct(
                F.col("topic").alias("name"), "original_partition_count",
                F.map_from_entries(F.transform("configurations", lambda c: F.struct(c["name"], c["value"]))).alias("configurations"),
                F.coalesce("partitions", empty.cast(per_topic.schema["partitions"].dataType)).alias("partitions")).alias("t")))
    def by_name(a, b):
        return F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0)

    doc = tdoc.groupBy("backup_id").agg(F.min("created_at").alias("created_at"),
                                        F.array_sort(F.collect_list("t"), by_name).alias("topics"))
    manifest = F.to_json(F.struct(F.unix_millis("created_at").alias("created_at"), "topics"), {"ignoreNullFields": "false"})
    return doc.select("backup_id", "created_at", manifest.alias("manifest"))


def apply_prune(segments: DataFrame, dropped: DataFrame, cutoff: int, pruned_at_ms: int,
                reason: str = "age") -> tuple[DataFrame, DataFrame]:
    """The manifest without the dropped segments, and the pruned ranges to record (inclusive
    ends, with segment and byte counts, the cutoff and the time of the prune)."""
    kept = manifest_rows(segments).join(dropped.select("object_key"), "object_key", "left_anti")
    ranges = merge_ranges(dropped).select(
        *BK, F.lit("pruned").alias("kind"), "start_offset", "end_offset", F.lit(reason).alias("reason"), "segments",
        "bytes", F.lit(cutoff).cast("long").alias("cutoff_timestamp"), F.lit(pruned_at_ms).cast("long").alias("recorded_at"))
    return kept, ranges
