"""Payload jobs against brute-force Python versions and an exact Avro round trip."""

import calendar
import json
import os
import struct

import pyarrow.parquet as pq

from offsetvault.operators import payloads as PL
from offsetvault.plans import payloads as P
from offsetvault.plans import profile as PR


def murmur2(data: bytes) -> int:
    m = 0x5BD1E995
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rem = len(data) % 4
    if rem >= 3:
        h ^= data[4 * n4 + 2] << 16
    if rem >= 2:
        h ^= data[4 * n4 + 1] << 8
    if rem >= 1:
        h ^= data[4 * n4]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def test_python_murmur2_matches_published_vectors():
    assert [murmur2(b"21"), murmur2(b"foobar"), murmur2(b"abc")] == [-973932308, -790332482, 479470107]


def _zz(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _s(x: str) -> bytes:
    b = x.encode()
    return _zz(len(b)) + b


# Reading schemas for a made-up test registry: version 2 adds a nullable zone.
FIELDS = [{"name": "deviceId", "type": "string"}, {"name": "site", "type": "string"},
          {"name": "readingTime", "type": {"type": "long", "logicalType": "timestamp-millis"}},
          {"name": "seq", "type": "long"}, {"name": "powerKw", "type": "double"}, {"name": "voltageV", "type": "double"},
          {"name": "tempC", "type": ["null", "double"], "default": None},
          {"name": "status", "type": {"type": "enum", "name": "S", "symbols": ["RUNNING", "IDLE", "DERATED", "TRIPPED"]}},
          {"name": "firmware", "type": "string"}, {"name": "frame", "type": "bytes"}]
V1 = {"type": "record", "name": "R", "fields": FIELDS}
V2 = {"type": "record", "name": "R", "fields": FIELDS + [{"name": "zone", "type": ["null", "string"], "default": None}]}


def _encode(r: dict, v2: bool) -> bytes:
    body = (_s(r["deviceId"]) + _s(r["site"]) + _zz(r["readingTime"]) + _zz(r["seq"]) + struct.pack("<d", r["powerKw"])
            + struct.pack("<d", r["voltageV"]) + (_zz(0) if r["tempC"] is None else _zz(1) + struct.pack("<d", r["tempC"]))
            + _zz(["RUNNING", "IDLE", "DERATED", "TRIPPED"].index(r["status"])) + _s(r["firmware"])
            + _zz(len(r["frame"])) + r["frame"])
    if v2:
        body += _zz(0) if r["zone"] is None else _zz(1) + _s(r["zone"])
    return body


def _frame(sid: int, body: bytes) -> bytes:
    return b"\x00" + sid.to_bytes(4, "big") + body


def test_decoding_round_trip_with_odd_values(spark):
    # Made-up readings, framed with two schema versions, plus values that must fail to decode.
    readings = [
        dict(deviceId="n-1", site="s", readingTime=1735689600000, seq=0, powerKw=1.5, voltageV=230.0, tempC=None,
             status="IDLE", firmware="1.0", frame=b"\x01" * 300, zone=None),
        dict(deviceId="n-é", site="s2", readingTime=-5, seq=-7, powerKw=-0.25, voltageV=0.0, tempC=21.5,
             status="TRIPPED", firmware="", frame=b"", zone="z-3"),
    ]
    values = [_frame(11, _encode(readings[0], False)), _frame(12, _encode(readings[1], True)),
              b'{"json": 1}', None, b"", _frame(99, b"\x00"), _frame(11, _encode(readings[0], False)[:-3]),
              _frame(11, _encode(readings[0], False) + b"\x00")]
    rows = [("plant-telemetry-x", 0, i, 0, b"k", v, []) for i, v in enumerate(values)]
    schema = ("topic string, partition int, offset long, ts_ms long, key binary, value binary, "
              "headers array<struct<key:string,value:binary>>")
    log = spark.createDataFrame(rows, schema)
    reg = {11: (json.dumps(V1), None), 12: (json.dumps(V2), "AVRO")}
    got = {r["offset"]: r for r in PL.decode_values(log, reg, "plant-telemetry-").collect()}
    assert [got[i]["error"] for i in range(8)] == [None, None, "bad_magic", "bad_magic", "bad_magic", "unknown_schema",
                                                   "decode_failed", "decode_failed"]
    for i, r in enumerate(readings):
        g = got[i]
        assert (g["deviceId"], g["site"], g["seq"], g["powerKw"], g["voltageV"], g["tempC"], g["status"], g["firmware"],
                g["frame_len"], g["zone"]) == (r["deviceId"], r["site"], r["seq"], r["powerKw"], r["voltageV"], r["tempC"],
                                               r["status"], r["firmware"], len(r["frame"]), r["zone"])
    assert got[0]["readingTime"] is not None and got[2]["deviceId"] is None
    exported = {r["offset"]: r for r in PL.readable_export(log, reg).collect()}
    d = json.loads(exported[1]["decoded"])
    assert list(d) == [f["name"] for f in V2["fields"]] and d["frame"] == 0 and d["readingTime"] == -5
    assert exported[0]["schema_id"] == 11 and exported[2]["schema_id"] is None


def test_readable_export_keys_and_headers(spark):
    # Made-up record with an invalid UTF-8 key and headers holding null and empty values.
    rows = [("t", 0, 0, 1, b"ab\xffc", None, [("a", None), ("b", b""), ("ü", b"\x00\x01")]),
            ("t", 0, 1, 1, None, None, [])]
    schema = ("topic string, partition int, offset long, ts_ms long, key binary, value binary, "
              "headers array<struct<key:string,value:binary>>")
    out = {r["offset"]: r for r in PL.readable_export(spark.createDataFrame(rows, schema), {}).collect()}
    assert out[0]["key_text"] == "ab�c" and out[1]["key_text"] is None
    assert json.loads(out[0]["headers_json"]) == [{"key": "a", "value": None}, {"key": "b", "value": ""},
                                                  {"key": "ü", "value": "AAE="}]
    assert out[0]["error"] == "bad_magic"


def test_table_to_log_brute_force(spark, sf0001):
    got = {r["event_id"]: tuple(r) for r in P.table_to_log(spark, sf0001).collect()}
    ev = pq.read_table(os.path.join(sf0001, "events.parquet")).to_pylist()
    per: dict[int, list] = {}
    for e in ev:
        key = f"dev-{e['user_id']:05d}".encode()
        p = (murmur2(key) & 0x7FFFFFFF) % 6
        ts = calendar.timegm(e["ts"].timetuple()) * 1000 + e["ts"].microsecond // 1000
        per.setdefault(p, []).append((ts, e["event_id"], key, e["props"]))
    want = {}
    for p, items in per.items():
        items.sort()
        cut = len(items) * 7 // 10
        for off, (ts, eid, key, props) in enumerate(items):
            sid = 3 if off < cut else 4
            value = b"\x00" + sid.to_bytes(4, "big") + props.encode()
            want[eid] = (eid, p, off, ts, key.hex().upper(), value.hex().upper())
    assert got == want


def test_key_placement_brute_force(spark, sf001):
    got = {(r["topic"], r["partition"]): (r["keys"], r["records"], r["misplaced"])
           for r in PR.key_placement(spark, sf001).collect()}
    log = pq.read_table(os.path.join(sf001, "log_records.parquet"), columns=["topic", "partition", "offset", "key"]).to_pylist()
    offs = pq.read_table(os.path.join(sf001, "partition_offsets.parquet")).to_pylist()
    n = {}
    for o in offs:
        n.setdefault(o["topic"], set()).add(o["partition"])
    seen = {}
    for r in log:
        seen[(r["topic"], r["partition"], r["offset"])] = r["key"]
    want = {(t, p): [set(), 0, 0] for t, ps in n.items() for p in ps}
    for (t, p, _), k in seen.items():
        if k is None:
            continue
        e = (murmur2(k) & 0x7FFFFFFF) % len(n[t])
        want[(t, e)][0].add(k)
        want[(t, p)][1] += 1
        want[(t, p)][2] += e != p
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in want.items()}


def _canon(text, kind):
    return (kind or "AVRO", json.dumps(json.loads(text), sort_keys=True, separators=(",", ":")))


def test_schema_comparison_and_migration_brute_force(spark, sf001):
    reg = pq.read_table(os.path.join(sf001, "schema_registry.parquet")).to_pylist()
    used = {r["schema_id"] for r in PR.wire_frames(spark, sf001).collect() if r["schema_id"] is not None}
    src = {r["id"]: r for r in reg if r["registry"] == "source"}
    tgt = {r["id"]: r for r in reg if r["registry"] == "target"}
    want = {i: (i in src, i in tgt, i in src and i in tgt and _canon(src[i]["schema"], src[i]["schema_type"])
                == _canon(tgt[i]["schema"], tgt[i]["schema_type"])) for i in used}
    got = {r["id"]: (r["in_source"], r["in_target"], r["equal"]) for r in P.compare_schemas(spark, sf001).collect()}
    assert got == want
    plan = P.schema_migration(spark, sf001).collect()
    imports = sorted((s["subject"], s["version"], i) for i in used if i in src and i not in tgt for s in src[i]["subjects"])
    got_imports = sorted((r["import_order"], r["subject"], r["version"], r["id"]) for r in plan if r["action"] == "import")
    assert [g[1:] for g in got_imports] == imports and [g[0] for g in got_imports] == list(range(1, len(imports) + 1))
    other = {r["id"]: r["action"] for r in plan if r["action"] != "import"}
    assert other == {i: ("unknown" if i not in src else "skip" if want[i][2] else "conflict")
                     for i in used if not (i in src and i not in tgt)}


def test_decode_sample_selection(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "restored_records.parquet"), columns=["topic", "partition", "offset"]).to_pylist()
    per = {}
    for r in rows:
        per.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
    n = 4
    want = set()
    for k, offs in per.items():
        offs.sort()
        step = max(1, len(offs) // n)
        want |= {(*k, o) for i, o in enumerate(offs) if i % step == 0 and i // step < n}
    got = P.decode_sample_check(spark, sf001, n=n).collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in got} == want
    assert all(r["decoded"] for r in got if r["offset"] is not None)


def test_schemas_that_are_not_json_compare_by_text(spark):
    """Made-up schemas."""
    from offsetvault.operators import payloads

    rows = [("source", 1, "message A {}", "PROTOBUF"), ("target", 1, "message B {}", "PROTOBUF"), ("source", 2, '{"b": 1, "a": 2}', None), ("target", 2, '{"a":2,"b":1}', "AVRO")]
    registry = spark.createDataFrame(rows, "registry string, id long, schema string, schema_type string")
    used = spark.createDataFrame([(1,), (2,)], "id long")
    assert {(r.id, r.equal) for r in payloads.compare_schemas(used, registry).collect()} == {(1, False), (2, True)}


def test_schema_numbers_compare_by_value():
    from offsetvault.operators.payloads import comparable_schema

    same = ['{"a": [100, 0]}', '{"a":[1E2,-0.0]}', '{"a": [100.00, 0e5]}']
    assert len({comparable_schema(s) for s in same}) == 1
    others = ['{"a": ["100", 0]}', '{"a": [100.01, 0]}', '{"a": [12345678901234567890123456789012345, 0]}', '{"a": [12345678901234567890123456789012346, 0]}', "message A {}"]
    assert len({comparable_schema(s) for s in [same[0], *others]}) == 6 and comparable_schema(None) is None


def test_log_of_a_table_keeps_events_without_a_time(spark):
    import os

    from offsetvault.plans import payloads

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = payloads.table_to_log(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/events.parquet").count()


def test_key_hash_of_one_very_long_key_among_many_short_ones():
    from offsetvault.functions.murmur2 import murmur2_array

    keys = [b"", b"abc", None] + [b"k%d" % i for i in range(20_000)] + [b"x" * 100_003]
    got = murmur2_array(keys)
    assert all(int(h) == murmur2(k) for k, h in zip(keys, got) if k is not None)
