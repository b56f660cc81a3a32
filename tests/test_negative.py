"""Fault scenarios the data carries must fail the gate named for them, and only that one."""

from pyspark.sql import functions as F

from offsetvault.plans import archive_checks as C
from offsetvault.plans import payloads as P
from offsetvault.plans import restore as RS
from offsetvault.plans import retention as R


def test_gap_fails_coverage_and_strict_validation(spark, sf001):
    gates = {(r["backup_id"], r["gate"]): r["passed"] for r in C.verify_backup(spark, sf001).collect()}
    assert gates[("bk-00-full", "coverage")] and not gates[("bk-00-gapped", "coverage")]
    v = {r["backup_id"]: r for r in C.validate_archive(spark, sf001).collect()}
    assert v["bk-00-gapped"]["gaps"] > 0 and not v["bk-00-gapped"]["strict_ok"]
    holes = C.manifest_continuity(spark, sf001).filter(F.col("backup_id") == "bk-00-gapped").count()
    assert holes >= 6


def test_pruned_archive_stays_valid_but_not_strict(spark, sf001):
    v = {r["backup_id"]: r for r in C.validate_archive(spark, sf001).collect()}
    aged = v["bk-00-aged"]
    assert aged["pruned"] > 0 and not aged["strict_ok"]
    assert aged["status"] == ("valid" if aged["missing"] + aged["corrupt"] + aged["missing_topics"] == 0 else "invalid")


def test_changed_objects_are_caught(spark, sf001):
    from offsetvault.operators import archive as A

    seg = spark.read.parquet(f"{sf001}/archive_segments.parquet")
    obj = spark.read.parquet(f"{sf001}/store_objects.parquet")
    keys = [r["object_key"] for r in seg.filter(F.col("backup_id") == "bk-00-full").orderBy("object_key").limit(3).collect()]
    # Faults made for the test: one object's stored hash changed (a flipped byte), one object
    # gone from the store, one manifest hash missing.
    objects = (obj.filter(~((F.col("bucket") == "primary") & (F.col("object_key") == keys[1])))
               .withColumn("sha256", F.when((F.col("bucket") == "primary") & (F.col("object_key") == keys[0]),
                                            F.sha2(F.col("sha256"), 256)).otherwise(F.col("sha256"))))
    segments = seg.withColumn("sha256", F.when(F.col("object_key") == keys[2], F.lit(None)).otherwise(F.col("sha256")))
    before = {r["object_key"]: r["status"] for r in A.verify_objects(seg, obj).collect()}
    after = {r["object_key"]: r["status"] for r in A.verify_objects(segments, objects).collect()}
    assert [after[k] for k in keys] == ["hash_mismatch", "missing", "no_hash"]
    assert all(after[k] == before[k] for k in after if k not in keys)
    v0 = {r["backup_id"]: r for r in A.validate_archive(seg, spark.read.parquet(f"{sf001}/archive_ranges.parquet"), obj,
                                                          spark.read.parquet(f"{sf001}/archive_topics.parquet")).collect()}
    v1 = {r["backup_id"]: r for r in A.validate_archive(segments, spark.read.parquet(f"{sf001}/archive_ranges.parquet"),
                                                          objects, spark.read.parquet(f"{sf001}/archive_topics.parquet")).collect()}
    full0, full1 = v0["bk-00-full"], v1["bk-00-full"]
    assert (full1["missing"], full1["corrupt"]) == (full0["missing"] + 1, full0["corrupt"] + 2)
    assert full1["status"] == "invalid"


def test_wrong_target_schema_is_a_conflict(spark, sf001):
    cmp = {r["id"]: r for r in P.compare_schemas(spark, sf001).collect()}
    assert cmp[21]["in_target"] and not cmp[21]["equal"]
    assert cmp[11]["equal"]
    plan = {(r["id"], r["action"]) for r in P.schema_migration(spark, sf001).collect()}
    assert (21, "conflict") in plan and (11, "skip") in plan and (99, "unknown") in plan


def test_unacknowledged_consumer_fails_the_gate(spark, sf001):
    ok = {(r["topic"], r["gate"]): r["passed"] for r in R.retention_gate(spark, sf001).collect()}
    none = {(r["topic"], r["gate"]): r["passed"] for r in R.retention_gate(spark, sf001, acknowledged=[]).collect()}
    impacted = {r["topic"] for r in R.consumer_impact(spark, sf001, acknowledged=[]).collect()}
    assert impacted
    for t in impacted:
        assert not none[(t, "acknowledged")]
    assert all(ok[k] == none[k] for k in ok if k[1] != "acknowledged")


def test_restored_defects_are_counted(spark, sf001):
    audit = {r["partition"]: r for r in RS.provenance_audit(spark, sf001).collect()}
    p1 = audit[1]
    assert p1["missing_offset"] == 1 and p1["bad_offset"] == 1 and p1["repeated_names"] >= 1
    breaks = [r for r in __import__("offsetvault.plans.profile", fromlist=["x"]).offset_breaks(spark, sf001).collect()
              if r["kind"] == "restore"]
    assert breaks


def test_future_timestamp_pins_later_segments(spark):
    from offsetvault.operators.retention import retention_plan

    # Made-up broker reading: six old segments, the third holding a timestamp after now.
    now, day = 1_000_000_000_000, 86_400_000
    segs = [("t", 0, i * 10, 100, now - 40 * day + (60 * day if i == 2 else 0), False) for i in range(6)]
    seg = spark.createDataFrame(segs, "topic string, partition int, base_offset long, log_bytes long, "
                                      "index_max_ts long, active boolean")
    off = spark.createDataFrame([("t", 0, 0, 60)], "topic string, partition int, log_start long, high_watermark long")
    got = {r["base_offset"]: r["deleted"] for r in retention_plan(seg, off, now, 30 * day).collect()}
    assert got == {0: True, 10: True, 20: False, 30: False, 40: False, 50: False}
