import hashlib
import struct


from offsetvault.operators.fingerprint import day_digests
from offsetvault.plans.baseline import DAY_FINGERPRINTS_SQL, baseline_fingerprint
from tests.conftest import assert_same


def test_baseline_matches_oracle(spark, sf001):
    assert_same(baseline_fingerprint(spark, sf001), sf001, DAY_FINGERPRINTS_SQL)


def _lp(b):
    return struct.pack(">i", -1) if b is None else struct.pack(">i", len(b)) + b


def _canonical(p, o, ts, k, v, hs):
    kept = [h for h in hs if h[0] not in ("x-original-offset", "x-original-timestamp",
                                            "x-source-partition", "x-source-cluster")]
    out = struct.pack(">iqq", p, o, ts) + _lp(k) + _lp(v) + struct.pack(">i", len(kept))
    for name, val in kept:
        out += _lp(name.encode()) + _lp(val)
    return out


def test_digest_against_hashlib_with_odd_rows(spark):
    # Made-up records: null against empty fields, repeated and non-ASCII header names,
    # negative and midnight times, a copied row and shuffled input order.
    rows = [
        ("t", 0, 0, 0, None, b"", []),
        ("t", 0, 1, 86_399_999, b"", None, [("retry", b"1"), ("retry", None), ("ñame", b"")]),
        ("t", 0, 2, 86_400_000, b"k", b"v", [("x-original-offset", b"\x01" * 8), ("a", b"b")]),
        ("t", 0, 3, -1, b"k2", b"\x00\x00\x00\x00\x0b", []),
        ("t", 0, 3, -1, b"k2", b"\x00\x00\x00\x00\x0b", []),
        ("t", 1, 7, 5, None, None, []),
    ]
    schema = ("topic string, partition int, offset long, ts_ms long, key binary, value binary, "
              "headers array<struct<key:string,value:binary>>")
    df = spark.createDataFrame(list(reversed(rows)), schema).repartition(3)
    got = {(r["partition"], str(r["day"])): r for r in day_digests(df).collect()}
    expect = {}
    for t, p, o, ts, k, v, hs in dict.fromkeys((*r[:6], tuple(r[6])) for r in rows):
        day = ts // 86_400_000
        expect.setdefault((p, day), []).append((o, _canonical(p, o, ts, k, v, hs)))
    assert len(got) == len(expect)
    import datetime as dt
    for (p, day), items in expect.items():
        items.sort()
        sha = hashlib.sha256(b"".join(b for _, b in items)).hexdigest()
        r = got[(p, str(dt.date(1970, 1, 1) + dt.timedelta(days=day)))]
        assert r["sha256"] == sha
        assert r["count"] == len(items)
