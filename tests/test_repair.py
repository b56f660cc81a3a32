"""The repair plan against sets of offsets, and stages of retention against SQL."""

import collections

import pytest
from pyspark.sql import functions as F

from offsetvault.operators import repair as RP
from offsetvault.plans import archive_checks, retention
from offsetvault.sources.tables import Tables
from tests.conftest import assert_same, data_root


def expected(segments, ranges, objects, offsets):
    """Plain Python over collected rows."""
    primary = {o.object_key: o for o in objects if o.bucket == "primary"}
    replica = {o.object_key: o for o in objects if o.bucket == "replica"}

    def status(s):
        o = primary.get(s.object_key)
        if o is None:
            return "missing"
        if s.sha256 is None:
            return "no_hash"
        if s.sha256.lower() != o.sha256.lower():
            return "hash_mismatch"
        return "size_mismatch" if s.compressed_size is not None and s.compressed_size != o.size_bytes else "ok"

    segments = {s.object_key: s for s in segments}.values()
    sound = collections.defaultdict(lambda: collections.defaultdict(set))
    for s in segments:
        if status(s) == "ok":
            sound[s.topic, s.partition][s.backup_id].update(range(s.start_offset, s.end_offset + 1))
    latest = {}
    for o in sorted(offsets, key=lambda o: o.observed_at):
        latest[o.topic, o.partition] = range(o.log_start, o.high_watermark)
    found = [(s, status(s), s.end_offset) for s in segments if status(s) not in ("ok", "no_hash")]
    found += [(r, "gap", r.end_offset - 1) for r in ranges if r.kind == "gap"]
    for s, damage, end in found:
        key = None if damage == "gap" else s.object_key
        copy, wanted = replica.get(key), set(range(s.start_offset, end + 1))
        others = sorted(b for b, held in sound[s.topic, s.partition].items() if b != s.backup_id and wanted <= held)
        live = latest.get((s.topic, s.partition), range(0))
        if copy and s.sha256 and copy.sha256.lower() == s.sha256.lower() and s.compressed_size in (None, copy.size_bytes):
            source = "replica"
        else:
            source = "archive" if others else "log" if s.start_offset in live and end in live else "lost"
        yield s.backup_id, s.topic, s.partition, damage, key, s.start_offset, end, source, others[0] if source == "archive" else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_repair_plan(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    want = set(expected(*(x.collect() for x in (t.archive_segments, t.archive_ranges, t.store_objects, t.partition_offsets))))
    got = [tuple(r) for r in archive_checks.repair_plan(spark, f"{data_root()}/{folder}").collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_every_source(spark):
    """Made-up archives: what backup a lost is held by the replica, by two adjoining segments of c together, by the log, or by nobody."""
    segments = spark.createDataFrame(
        [("a", "t", 0, f"a/{i}", i * 10, i * 10 + 9, f"{i}", 5) for i in range(6)] + [("b", "t", 0, "b/0", 10, 14, "x", 5), ("b", "t", 0, "b/1", 16, 40, "x", 5)]
        + [("c", "t", 0, "c/0", 5, 14, "x", None), ("c", "t", 0, "c/1", 15, 19, "x", 5), ("c", "t", 0, "c/2", 20, 29, "x", 5)],
        "backup_id string, topic string, partition int, object_key string, start_offset long, end_offset long, sha256 string, compressed_size long")
    objects = spark.createDataFrame(
        [("primary", k, "x", 5) for k in ("b/0", "b/1", "c/0", "c/1")] + [("primary", "a/5", "5", 6), ("replica", "a/0", "0", 5), ("replica", "a/1", "1", 4)],
        "bucket string, object_key string, sha256 string, size_bytes long")
    ranges = spark.createDataFrame([("a", "t", 0, "gap", 60, 70), ("a", "t", 0, "pruned", 80, 90)], "backup_id string, topic string, partition int, kind string, start_offset long, end_offset long")
    offsets = spark.createDataFrame([("t", 0, 50, 70)], "topic string, partition int, log_start long, high_watermark long")
    got = {(r.backup_id, r.start_offset): (r.damage, r.source, r.from_backup) for r in RP.repair_plan(segments, ranges, objects, offsets).collect()}
    assert got == {("a", 0): ("missing", "replica", None), ("a", 10): ("missing", "archive", "c"), ("a", 20): ("missing", "archive", "b"), ("a", 30): ("missing", "archive", "b"),
                   ("a", 40): ("missing", "lost", None), ("a", 50): ("size_mismatch", "log", None), ("a", 60): ("gap", "log", None), ("c", 20): ("missing", "archive", "b")}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_retention_stages(spark, folder, tmp_path):
    folder = f"{data_root()}/{folder}"
    plan = retention.retention_stages(spark, folder, out_dir=str(tmp_path / "out"))
    assert_same(plan, folder, retention.RETENTION_STAGES_SQL)
    groups = spark.read.parquet(str(tmp_path / "out/groups"))
    assert groups.count() == plan.agg(F.sum("groups_hit")).first()[0] > 0
