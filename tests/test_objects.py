"""Restores from stored objects: against plain Python over the log, and with objects damaged for the test."""

import collections
import hashlib
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offsetvault.functions.records import PROVENANCE_HEADERS
from offsetvault.plans import restore as R
from offsetvault.sources.tables import Tables
from tests.conftest import data_root


def _field(data):
    return b"\xff\xff\xff\xff" if data is None else struct.pack(">i", len(data)) + bytes(data)


def _bytes(r):
    own = [h for h in r.headers if h.key not in PROVENANCE_HEADERS]
    return (struct.pack(">iqq", r.partition, r.offset, r.ts_ms) + _field(r.key) + _field(r.value) + struct.pack(">i", len(own))
            + b"".join(_field(h.key and h.key.encode()) + _field(h.value) for h in own))


def expected(t):
    log = collections.defaultdict(dict)
    for r in t.log_records.collect():
        log[r.topic, r.partition][r.offset] = r
    windows = {w.request_id: (w.window_start, w.window_end) for w in R.RS.plan_windows(t.restore_requests).collect()}
    segments = {s.object_key: s for s in t.archive_segments.collect()}.values()
    for q in t.restore_requests.collect():
        start, end = windows.get(q.request_id, (float("-inf"), float("inf")))
        if start is None or end is None:
            continue
        following = collections.Counter()
        for s in sorted((s for s in segments if (s.backup_id, s.topic) == (q.backup_id, q.source_topic)), key=lambda s: (s.partition, s.start_offset)):
            part = log[s.topic, s.partition]
            held = [part[o] for o in range(s.start_offset, s.end_offset + 1) if o in part]
            if held and min(r.ts_ms for r in held) <= end and max(r.ts_ms for r in held) >= start:
                inside = [r for r in held if start <= r.ts_ms <= end]
                yield (q.request_id, s.object_key, s.partition, len(inside), following[s.partition] if inside else None, hashlib.sha256(b"".join(map(_bytes, inside))).hexdigest())
                following[s.partition] += len(inside)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_request(spark, folder, tmp_path):
    folder = f"{data_root()}/{folder}"
    got = [tuple(r) for r in R.restore_from_objects(spark, folder, str(tmp_path / "out")).collect()]
    want = list(expected(Tables(spark, folder)))
    assert len(got) == len(want) and set(got) == set(want)
    written = spark.read.parquet(str(tmp_path / "out/restored/topics"))
    dense = written.groupBy("topic", "partition").agg(F.count("*"), F.countDistinct("offset"), F.min("offset"), F.max("offset") + 1).collect()
    assert sum(r[2] for r in dense) == sum(r[3] for r in want) and all(r[2] == r[3] == r[5] and r[4] == 0 for r in dense)
