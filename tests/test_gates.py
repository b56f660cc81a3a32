"""Composite checks and manifest documents against Python over the same tables."""

import json
import os

import pyarrow.parquet as pq

from offsetvault.plans import archive_checks as C
from offsetvault.plans import retention as R


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _earliest(rows):
    first = {}
    for r in rows:
        k = (r["topic"], r["partition"])
        if k not in first or r["observed_at"] < first[k]["observed_at"]:
            first[k] = r
    return first


def _log_offsets(folder):
    out = {}
    for r in pq.read_table(os.path.join(folder, "log_records.parquet"), columns=["topic", "partition", "offset"]).to_pylist():
        out.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    return out


def test_verify_backup_gates(spark, sf001):
    got = {(r["backup_id"], r["gate"]): r["passed"] for r in C.verify_backup(spark, sf001).collect()}
    topics = _rows(sf001, "archive_topics")
    segs = {r["object_key"]: r for r in _rows(sf001, "archive_segments")}.values()
    ranges = _rows(sf001, "archive_ranges")
    objects = {r["object_key"]: r for r in _rows(sf001, "store_objects") if r["bucket"] == "primary"}
    first = _earliest(_rows(sf001, "partition_offsets"))
    groups = _rows(sf001, "group_offsets")
    log = _log_offsets(sf001)
    want = {}
    for b in {t["backup_id"] for t in topics}:
        names = {t["topic"] for t in topics if t["backup_id"] == b}
        ok = not any(r["backup_id"] == b for r in ranges)
        for (topic, p), o in first.items():
            if topic not in names:
                continue
            mine = sorted((s["start_offset"], s["end_offset"]) for s in segs
                          if s["backup_id"] == b and s["topic"] == topic and s["partition"] == p)
            lo = mine[0][0] if (b.endswith("-since") and mine) else o["log_start"]
            covered = set()
            prev = None
            for s, e in mine:
                if prev is not None and s <= prev:
                    ok = False
                prev = e if prev is None else max(prev, e)
                covered |= set(range(s, e + 1))
            held = set(range(lo, o["high_watermark"]))
            if "alarm" in topic:
                held &= log.get((topic, p), set())
            if held - covered:
                ok = False
        want[(b, "coverage")] = ok
        cfg = True
        for t in topics:
            if t["backup_id"] != b:
                continue
            ret = [c["value"] for c in t["configurations"] if c["name"] == "retention.ms"]
            n = len({p for (tp, p) in first if tp == t["topic"]})
            cfg &= bool(ret) and ret[-1] == "-1" and t["original_partition_count"] == n
        want[(b, "config")] = cfg
        objs = True
        for s in segs:
            if s["backup_id"] != b:
                continue
            o = objects.get(s["object_key"])
            if o is None or s["sha256"] is None or s["sha256"].lower() != o["sha256"].lower() or (
                    s["compressed_size"] is not None and s["compressed_size"] != o["size_bytes"]):
                objs = False
        want[(b, "objects")] = objs
        snap = {g["topic"] for g in groups if g["source"] == "snapshot"}
        want[(b, "groups")] = b.endswith("-full") and bool(names & snap)
    assert got == want


def test_retention_gate_from_checked_parts(spark, sf001):
    got = {(r["topic"], r["gate"]): r["passed"] for r in R.retention_gate(spark, sf001).collect()}
    amb = {r["topic"] for r in R.ambiguous_segments(spark, sf001).collect()}
    fc = [r for r in R.retention_forecast(spark, sf001).collect() if r["partition"] is not None]
    first = _earliest(_rows(sf001, "partition_offsets"))
    impact = R.consumer_impact(spark, sf001).collect()
    topics = {t for t, _ in first}
    holes = [r for r in C.manifest_continuity(spark, sf001).collect() if r["backup_id"].endswith("-full")]
    log = _log_offsets(sf001)
    ranges = [r for r in _rows(sf001, "archive_ranges") if r["backup_id"].endswith("-full")]
    full_topics = {(t["topic"]) for t in _rows(sf001, "archive_topics") if t["backup_id"].endswith("-full")}
    for t in topics:
        lost = sum(1 for h in holes if h["topic"] == t)
        assert got[(t, "covered")] == (t in full_topics and lost == 0 and not any(r["topic"] == t for r in ranges))
        assert got[(t, "unambiguous")] == (t not in amb)
        assert got[(t, "not_emptied")] == all(r["new_log_start"] != first[(t, r["partition"])]["high_watermark"]
                                              for r in fc if r["topic"] == t)
        assert got[(t, "acknowledged")] == all(r["acknowledged"] for r in impact if r["topic"] == t)


def test_manifest_documents_hold_the_tables(spark, sf001):
    docs = {r["backup_id"]: json.loads(r["manifest"]) for r in C.manifest_documents(spark, sf001).collect()}
    segs = {r["object_key"]: r for r in _rows(sf001, "archive_segments")}.values()
    ranges = _rows(sf001, "archive_ranges")
    topics = _rows(sf001, "archive_topics")
    assert set(docs) == {t["backup_id"] for t in topics}
    for b, doc in docs.items():
        names = [t["name"] for t in doc["topics"]]
        assert names == sorted(names) == sorted(t["topic"] for t in topics if t["backup_id"] == b)
        for t in doc["topics"]:
            ids = [p["partition_id"] for p in t["partitions"]]
            assert ids == sorted(ids)
            cfg = next(x for x in topics if x["backup_id"] == b and x["topic"] == t["name"])["configurations"]
            assert t["configurations"] == {c["name"]: c["value"] for c in cfg}
            for p in t["partitions"]:
                mine = sorted((s for s in segs if s["backup_id"] == b and s["topic"] == t["name"]
                               and s["partition"] == p["partition_id"]), key=lambda s: s["start_offset"])
                assert [s["key"] for s in p["segments"]] == [s["object_key"] for s in mine]
                assert [s["compressed_size"] for s in p["segments"]] == [s["compressed_size"] for s in mine]
                gaps = sorted((r["start_offset"], r["end_offset"]) for r in ranges if r["backup_id"] == b
                              and r["topic"] == t["name"] and r["partition"] == p["partition_id"] and r["kind"] == "gap")
                assert [(g["start_offset"], g["end_offset"]) for g in p["gaps"]] == gaps
                pruned = [r for r in ranges if r["backup_id"] == b and r["topic"] == t["name"]
                          and r["partition"] == p["partition_id"] and r["kind"] == "pruned"]
                assert len(p["pruned"]) == len(pruned)


def test_manifest_documents_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from offsetvault.sources.manifests import manifest_ranges, manifest_topics, parse_documents
    from tests.conftest import assert_same

    assert_same(C.read_manifests(spark, sf001), sf001, C.MANIFEST_SEGMENT_ROWS_SQL)
    t = spark.read.parquet(f"{sf001}/archive_topics.parquet")
    docs = parse_documents(C.manifest_documents(spark, sf001))
    back = manifest_ranges(docs)
    assert back.count() == spark.read.parquet(f"{sf001}/archive_ranges.parquet").dropDuplicates().count()
    tops = manifest_topics(docs).select("backup_id", "topic", "original_partition_count",
                                        F.to_json("configurations").alias("c"))
    want = t.select("backup_id", "topic", "original_partition_count",
                    F.to_json(F.array_sort("configurations")).alias("c"))
    assert sorted(tops.collect()) == sorted(want.collect())


def test_baseline_checks_follow_the_profile(spark, sf001, tmp_path):
    from offsetvault.plans import baseline as B
    from offsetvault.plans import profile as P
    from offsetvault.plans import restore as RS

    gates = {(r["gate"], r["topic"], r["partition"]): r["passed"] for r in B.baseline_checks(spark, sf001).collect()}
    prof = {(r["topic"], r["partition"]): r for r in P.partition_profile(spark, sf001).collect()}
    for (topic, p), r in prof.items():
        assert gates[("count_matches", topic, p)] == r["count_ok"]
        assert gates[("contiguous", topic, p)] == (r["breaks"] == 0)
        assert gates[("framing", topic, p)] == (r["bad_magic"] == 0)
    future = {(r["topic"], r["partition"]) for r in P.late_records(spark, sf001).collect() if r["kind"] == "future"}
    assert all(not gates[("nothing_in_future", t, p)] for t, p in future)
    out = str(tmp_path / "vr")
    RS.verify_restore(spark, sf001, out_dir=out)
    names = {r["name"] for r in spark.read.parquet(f"{out}/gates").collect()}
    assert {"source_order", "time_preserved", "inside_window", "differences_explained", "decode_samples",
            "groups_mapped"} <= names


def test_segments_beyond_the_reading_fail_coverage(spark):
    """Made-up archives of a partition that held offsets 7 and 8."""
    from offsetvault.operators import archive as A

    segments = spark.createDataFrame([("exact", "t", 0, "e/0", 7, 8), ("wide", "t", 0, "w/0", 5, 9)],
                                     "backup_id string, topic string, partition int, object_key string, start_offset long, end_offset long")
    topics = segments.select("backup_id", "topic")
    offsets = spark.createDataFrame([("t", 0, 7, 9)], "topic string, partition int, log_start long, high_watermark long")
    ranges = segments.select("backup_id", "topic", "partition", "start_offset").limit(0)
    log = spark.createDataFrame([("t", 0, 7), ("t", 0, 8)], "topic string, partition int, offset long")
    rows = A.backup_coverage(log, segments, ranges, topics, offsets).collect()
    assert {r.backup_id: (r.uncovered_records, r.beyond) for r in rows} == {"exact": (0, 0), "wide": (0, 3)}
