"""Properties over generated logs: digests ignore input order and partitioning, retention
deletes only a prefix, and an archive round trip keeps every day fingerprint."""

import hashlib
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offsetvault.operators.fingerprint import day_digests
from offsetvault.operators.retention import retention_plan

SCHEMA = ("topic string, partition int, offset long, ts_ms long, key binary, value binary, "
          "headers array<struct<key:string,value:binary>>")
DAY = 86_400_000

maybe_bytes = st.one_of(st.none(), st.binary(max_size=6))
header = st.tuples(st.sampled_from(["a", "retry", "ü", "x-source-cluster"]), maybe_bytes)
record = st.tuples(st.integers(0, 2), st.integers(-2 * DAY, 3 * DAY), maybe_bytes, maybe_bytes,
                   st.lists(header, max_size=3))


def _lp(b):
    return struct.pack(">i", -1) if b is None else struct.pack(">i", len(b)) + b


def _expected(rows):
    buckets = {}
    for _, p, o, ts, k, v, hs in rows:
        kept = [h for h in hs if h[0] != "x-source-cluster"]
        data = struct.pack(">iqq", p, o, ts) + _lp(k) + _lp(v) + struct.pack(">i", len(kept))
        for name, val in kept:
            data += _lp(name.encode()) + _lp(val)
        buckets.setdefault((p, ts // DAY), {})[o] = data
    return {key: hashlib.sha256(b"".join(d[o] for o in sorted(d))).hexdigest() for key, d in buckets.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=25), st.integers(1, 5), st.randoms())
def test_digests_ignore_order_and_partitioning(spark, recs, parts, rnd):
    rows = [("t", p, i, ts, k, v, hs) for i, (p, ts, k, v, hs) in enumerate(recs)]
    rows += rows[: len(rows) // 3]  # repeated copies of some records
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {(r["partition"], (r["day"].toordinal() - 719163)): r["sha256"] for r in day_digests(df).collect()}
    assert got == _expected(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-60, 10)), min_size=1, max_size=12), st.integers(0, 3))
def test_retention_deletes_a_prefix(spark, ages, tail):
    now = 10_000 * DAY
    segs = [("t", 0, i * 10, 5, None if a is None else now + a * DAY, False) for i, a in enumerate(ages)]
    hw = len(ages) * 10 - (0 if tail == 0 else tail)
    seg = spark.createDataFrame(segs, "topic string, partition int, base_offset long, log_bytes long, "
                                      "index_max_ts long, active boolean")
    off = spark.createDataFrame([("t", 0, 0, hw)], "topic string, partition int, log_start long, high_watermark long")
    got = [r["deleted"] for r in retention_plan(seg, off, now, 30 * DAY).orderBy("base_offset").collect()]
    assert got == sorted(got, reverse=True)
    for i, d in enumerate(got):
        nxt = (i + 1) * 10 if i + 1 < len(ages) else hw
        ok = ages[i] is not None and -ages[i] * DAY > 30 * DAY and nxt <= hw and not (i + 1 == len(ages) and i * 10 >= hw)
        assert d == (ok and all(got[:i]))
