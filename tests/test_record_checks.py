"""Archives read back and restored topics, compared with plain Python over the same rows."""

import collections
import struct

import pytest

from offsetvault.operators import differences as D
from offsetvault.plans import record_checks
from offsetvault.sources.tables import Tables
from tests.conftest import data_root

OWN = ("x-original-offset", "x-original-timestamp", "x-source-partition", "x-source-cluster")
DAY = 86_400_000


def named(row, name):
    """The signed 64-bit number in the last header of this name, or None."""
    found = [h.value for h in row.headers if h.key == name]
    return struct.unpack("<q", found[-1])[0] if found and found[-1] is not None and len(found[-1]) == 8 else None


def content(row):
    return row.ts_ms, row.key, row.value, tuple((h.key, h.value) for h in row.headers if h.key not in OWN)


def log_of(t):
    return {(r.topic, r.partition, r.offset): r for r in t.log_records.collect()}


def differences(t):
    log, copies, segments = log_of(t), t.restored_copies.collect(), t.archive_segments.collect()
    for run in t.restore_runs.collect():
        lo = -(1 << 63) if run.window_start is None else run.window_start
        hi = 1 << 63 if run.window_end is None else run.window_end
        expected = {(p, o): r for (topic, p, o), r in log.items() if topic == run.source_topic and lo <= r.ts_ms <= hi}
        rows = sorted((r for r in copies if r.topic == run.target_topic), key=lambda r: r.offset)
        seen = collections.defaultdict(list)
        for r in rows:
            source = named(r, "x-original-offset")
            if (r.partition, source) not in expected:
                yield run.target_topic, r.partition, "unexpected", source, r.offset
                continue
            earlier = seen[r.partition]
            problems = {"repeated": source in earlier, "moved": any(e > source for e in earlier),
                        "altered": content(r) != content(expected[r.partition, source])}
            yield from ((run.target_topic, r.partition, name, source, r.offset) for name, found in problems.items() if found)
            earlier.append(source)
        for p, o in expected:
            if o not in seen[p]:
                holding = [s for s in segments if (s.backup_id, s.topic, s.partition) == (run.backup_id, run.source_topic, p) and s.start_offset <= o <= s.end_offset]
                skipped = holding and all(s.end_timestamp < lo or s.start_timestamp > hi for s in holding)
                yield run.target_topic, p, "skipped" if skipped else "missing", o, None


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_record_differences(spark, folder):
    folder = f"{data_root()}/{folder}"
    want = collections.Counter(differences(Tables(spark, folder)))
    got = collections.Counter(tuple(r) for r in record_checks.record_differences(spark, folder).collect())
    assert got == want and len({problem for _, _, problem, _, _ in want}) >= 4


def test_every_problem(spark):
    """A made-up topic of eight records: its restore has each kind of problem, and one row with two."""
    record = "topic string, partition int, offset long, ts_ms long, key binary, value binary, headers array<struct<key string, value binary>>"

    def restored(offset, source, value=b"v", key=b""):
        return "t-copy", 0, offset, 10 * (source or 0), key, value, [("a", None)] + ([] if source is None else [("x-original-offset", struct.pack("<q", source))])

    log = spark.createDataFrame([("t", 0, o, 10 * o, b"", b"v", [("a", None)]) for o in [*range(9), 3]], record)
    copies = spark.createDataFrame([restored(0, 1), restored(1, 3), restored(2, 2), restored(3, 3), restored(4, 4, b""), restored(5, None),
                                    restored(6, 8), restored(7, 1, key=None)], record)
    runs = spark.createDataFrame([("t-copy", "b", "t", 10, 70)], "target_topic string, backup_id string, source_topic string, window_start long, window_end long")
    segments = spark.createDataFrame([("b", "t", 0, "b/0", 0, 5, 0, 50), ("b", "t", 0, "b/1", 6, 6, 5, 6)],
                                     "backup_id string, topic string, partition int, object_key string, start_offset long, end_offset long, start_timestamp long, end_timestamp long")
    expected, rows = D.expected_records(runs, log), D.restored_rows(runs, copies)
    found = D.row_problems(D.compared_rows(expected, rows)).union(D.absent_records(expected, rows, runs, segments))
    assert {tuple(r)[2:] for r in found.collect()} == {
        ("moved", 2, 2), ("repeated", 3, 3), ("altered", 4, 4), ("unexpected", None, 5), ("unexpected", 8, 6), ("repeated", 1, 7),
        ("moved", 1, 7), ("altered", 1, 7), ("missing", 5, None), ("skipped", 6, None), ("missing", 7, None)}


def content_failures(t):
    """Failures per backup partition and gate; days are compared record by record instead of by hash."""
    ranges = {}
    for o in sorted(t.partition_offsets.collect(), key=lambda o: o.observed_at, reverse=True):
        ranges[o.topic, o.partition] = range(o.log_start, o.high_watermark)
    log = {k: r for k, r in log_of(t).items() if k[2] in ranges.get(k[:2], ())}
    segments = {s.object_key: s for s in t.archive_segments.collect() if s.topic.startswith("plant-alarms-") and s.backup_id.endswith("-full")}
    records = t.archived_records.collect()
    groups = t.group_offsets.collect()
    newest = max(g.observed_at for g in groups if g.source == "live")
    for place in {(s.backup_id, s.topic, s.partition) for s in segments.values()}:
        rows = [r for r in records if (r.backup_id, r.topic, r.partition) == place]
        held = collections.defaultdict(list)
        for r in rows:
            held[r.object_key].append(r.offset)
        yield *place, "segments", sum((len(o), min(o, default=None), max(o, default=None)) != (s.record_count, s.start_offset, s.end_offset)
                                      for s in segments.values() if (s.backup_id, s.topic, s.partition) == place for o in [held[s.object_key]])
        yield *place, "headers", sum((named(r, "x-original-offset"), named(r, "x-original-timestamp")) != (r.offset, r.ts_ms) for r in rows)
        source = {(r.ts_ms // DAY, o, content(r)) for (topic, p, o), r in log.items() if (topic, p) == place[1:]}
        yield *place, "content", len({d for d, _, _ in source ^ {(r.ts_ms // DAY, r.offset, content(r)) for r in rows}})
        sides = [{(g.group_id, g.committed) for g in groups if (g.topic, g.partition) == place[1:] and g.committed >= 0 and g.source == name
                  and (name == "snapshot" or g.observed_at == newest)} for name in ("snapshot", "live")]
        yield *place, "groups", len({g for g, _ in sides[0] ^ sides[1]})


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_backup_content(spark, folder, tmp_path):
    folder, out = f"{data_root()}/{folder}", str(tmp_path / "out")
    want = sorted(content_failures(Tables(spark, folder)))
    got = record_checks.verify_backup_content(spark, folder, out_dir=out)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert {g for *_, g, n in want if n} >= {"segments", "headers", "content"}
    days = spark.read.parquet(f"{out}/differing_days")
    assert days.count() == sum(n for *_, g, n in want if g == "content")
    assert spark.read.parquet(f"{out}/outside_stated_times").filter("ts_ms BETWEEN start_timestamp AND end_timestamp").count() == 0
    assert spark.read.parquet(f"{out}/largest_records").filter("octets > 0").count() == len({w[:3] for w in want})
