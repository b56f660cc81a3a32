"""The offset-bin primitives against brute force on generated logs, over many bin widths."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offsetvault.operators import bins
from offsetvault.operators.profile import assign_segments, late_records, log_breaks

SCHEMA = ("topic string, partition int, offset long, ts_ms long, key binary, value binary, "
          "headers array<struct<key:string,value:binary>>")

partition_log = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 50)), min_size=1, max_size=30)


def _rows(parts):
    rows = []
    for p, steps in enumerate(parts):
        off = 0
        for gap, ts in steps:
            off += gap
            rows.append(("t", p, off, ts, None, None, []))
    return rows


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(partition_log, min_size=1, max_size=3), st.integers(1, 9))
def test_carries_match_brute_force(spark, parts, width):
    rows = _rows(parts)
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)
    late = {(r["partition"], r["offset"]): r["lateness"] for r in late_records(df, 10**9, width).collect()
            if r["kind"] == "late"}
    brk = {(r["partition"], r["offset"]): r["prev_offset"] for r in log_breaks(df, width).collect()}
    want_late, want_brk = {}, {}
    by_p = {}
    for _, p, o, ts, *_ in rows:
        by_p.setdefault(p, []).append((o, ts))
    for p, items in by_p.items():
        items.sort()
        top = None
        for i, (o, ts) in enumerate(items):
            if top is not None and ts < top:
                want_late[(p, o)] = top - ts
            if i and o != items[i - 1][0] + 1:
                want_brk[(p, o)] = items[i - 1][0]
            top = ts if top is None else max(top, ts)
    assert late == want_late and brk == want_brk
    num = (df.dropDuplicates(["topic", "partition", "offset"])
           .withColumn("_bin", bins.offset_bin(F.col("offset"), width)))
    got = {(r["partition"], r["offset"]): r["pos"] for r in bins.dense_numbering(num, "offset", "pos", ("topic", "partition")).collect()}
    assert got == {(p, o): i for p, items in by_p.items() for i, (o, _) in enumerate(sorted(items))}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partition_log, st.lists(st.integers(-2, 160), min_size=1, max_size=6), st.integers(1, 7))
def test_forward_asof_matches_brute_force(spark, steps, probes, width):
    rows = _rows([steps])
    r = spark.createDataFrame([(p, o, 1000 - i) for i, (_, p, o, *_r) in enumerate(rows)], "partition int, src long, target long")
    pr = spark.createDataFrame([(0, c) for c in set(probes)], "partition int, committed long")
    got = {x["committed"]: x["asof_target"] for x in bins.forward_asof(r, pr, ["partition"], "src", "target", "committed", width).collect()}
    src = [(o, 1000 - i) for i, (_, _, o, *_r) in enumerate(rows)]
    want = {c: min((t for o, t in src if o >= c), default=None) for c in set(probes)}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partition_log, st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_segment_assignment_matches_brute_force(spark, steps, sizes):
    rows = _rows([steps])
    bases, b = [], 1
    for s in sizes:
        bases.append(b)
        b += s
    segs = spark.createDataFrame([("t", 0, x) for x in bases], "topic string, partition int, base_offset long")
    got = {r["offset"]: r["base_offset"] for r in assign_segments(spark.createDataFrame(rows, SCHEMA), segs).collect()}
    want = {o: max((x for x in bases if x <= o), default=None) for _, _, o, *_r in rows}
    assert got == want


def test_short_segments_beside_one_of_three_billion_offsets(spark):
    long_end = 3_000_000_000
    spans = [(i, i) for i in range(20)] + [(5, long_end), (64, 127), (long_end, long_end - 1)]
    offsets = [0, 5, 19, 20, 64, 100, 127, 128, long_end, long_end + 1]
    log = spark.createDataFrame([("t", 0, o, 0, None, None, []) for o in offsets], SCHEMA)
    segs = spark.createDataFrame([("t", 0, a, b) for a, b in spans], "topic string, partition int, lo long, hi long")
    joined = bins.members(bins.binned(log, 16, []), segs, "lo", "hi")
    got = sorted((r["offset"], r["lo"], r["hi"]) for r in joined.collect())
    assert got == sorted((o, a, b) for o in offsets for a, b in spans if a <= o <= b)


def test_starts_far_below_a_record_are_found(spark):
    log = spark.createDataFrame([("t", p, o, 0, None, None, []) for p, o in [(0, 1), (0, 7), (0, 10**12), (1, 3)]], SCHEMA)
    starts = spark.createDataFrame([("t", 0, 2), ("t", 0, 7), ("t", 2, 0)], "topic string, partition int, base_offset long")
    got = {(r["partition"], r["offset"]): r["base_offset"] for r in assign_segments(log, starts).collect()}
    assert got == {(0, 1): None, (0, 7): 7, (0, 10**12): 7, (1, 3): None}


def test_spans_meet_few_rows(spark):
    """1,000 windows of one archive: brute force agrees, and a row is compared with few windows that don't hold it."""
    rng = random.Random(3)
    windows = [("b", f"r{i}", a, a + rng.choice([-1, 0, 40, 5_000])) for i in range(1_000) for a in [rng.randrange(-1_000_000, 1_000_000)]]
    rows = [("b", t) for t in range(-1_000_000, 1_000_000, 1_777)] + [("other", 0), ("b", None)]
    w, r = spark.createDataFrame(windows, "backup_id string, request_id string, lo long, hi long"), spark.createDataFrame(rows, "backup_id string, t long")
    got = bins.in_spans(r, w, ["backup_id"], "t", "lo", "hi")
    want = sorted((t, i) for b, t in rows if b == "b" and t is not None for _, i, lo, hi in windows if lo <= t <= hi)
    assert sorted((x.t, x.request_id) for x in got.collect()) == want and got.columns == ["backup_id", "t", "request_id", "lo", "hi"]
    slots = bins.explode_spans(w, "lo", "hi").groupBy("_level", "_slot").count().agg(F.max("count")).first()[0]
    assert slots < 30
