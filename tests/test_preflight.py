"""Gates before retention is lowered, and the settings that archives captured."""

import datetime as dt

import pytest

from offsetvault.operators import archive as A
from offsetvault.operators import retention as R
from offsetvault.plans import archive_checks, retention
from tests.conftest import assert_same, data_root

NOW = 1_000_000


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_preflight_matches_sql(spark, folder):
    folder = f"{data_root()}/{folder}"
    assert_same(retention.retention_preflight(spark, folder), folder, retention.PREFLIGHT_GATES_SQL)


def at(second):
    return dt.datetime.fromtimestamp(second, dt.timezone.utc)


def sound():
    """A made-up topic whose archive, copy, readings and newest data are all in order."""
    return {"segments": [["b-full", "t", 0, "b-full/0", "AB", None], ["b-full", "t", 0, "b-full/1", "cd", 7]],
            "objects": [["primary", "b-full/manifest.json", "m", 3, None, None], ["replica", "b-full/manifest.json", "m", 3, None, None],
                        ["replica", "b-full/0", "ab", 5, "COMPLIANCE", at(2_000)], ["replica", "b-full/1", "cd", 7, "COMPLIANCE", at(2_000)]],
            "offsets": [["t", 0, 1, 9, at(1)], ["t", 1, 0, 0, at(1)], ["t", 0, 1, 9, at(2)], ["t", 1, 0, 0, at(2)]],
            "files": [["t", 0, 0, 50, at(1)], ["t", 0, 0, 50, at(2)]],
            "log": [["t", NOW - 89], ["t", NOW + 1]]}


SCHEMAS = {"segments": "backup_id string, topic string, partition int, object_key string, sha256 string, compressed_size long",
           "objects": "bucket string, object_key string, sha256 string, size_bytes long, lock_mode string, retain_until timestamp",
           "offsets": "topic string, partition int, log_start long, high_watermark long, observed_at timestamp",
           "files": "topic string, partition int, base_offset long, log_bytes long, observed_at timestamp",
           "log": "topic string, ts_ms long"}

DAMAGE = [
    (None, None, None, None, None),
    ("anchor_intact", "objects", 1, 3, 4), ("anchor_intact", "objects", 1, 2, "x"), ("anchor_intact", "objects", 1, 0, "other"),
    ("sealed_copy", "segments", 0, 4, None), ("sealed_copy", "objects", 3, 3, 8), ("sealed_copy", "objects", 2, 4, "GOVERNANCE"),
    ("sealed_copy", "objects", 2, 5, at(1_000)), ("sealed_copy", "objects", 2, 1, "b-full/9"),
    ("unchanged", "offsets", 3, 1, 2), ("unchanged", "offsets", 0, 2, 2), ("unchanged", "files", 1, 3, 51), ("unchanged", "files", 1, 2, 1),
    ("newest_survives", "log", 0, 1, NOW - 90),
]


@pytest.mark.parametrize("gate,table,row,column,value", DAMAGE, ids=[f"{d[0]}-{d[1]}-{d[3]}" for d in DAMAGE])
def test_one_damaged_value_fails_one_gate(spark, gate, table, row, column, value):
    rows = sound()
    if gate:
        rows[table][row][column] = value
    t = {name: spark.createDataFrame([tuple(r) for r in rows[name]], schema) for name, schema in SCHEMAS.items()}
    gates = R.preflight_gates(t["segments"], t["objects"], R.unchanged_topics(t["offsets"], t["files"]), t["log"], NOW, 100, 10).collect()
    assert len(gates) == 4 and [g.gate for g in gates if not g.passed] == ([gate] if gate else [])


def test_captured_settings(spark):
    """Made-up archives of one topic: the second lacks a setting, the third has another value, the last has a new setting."""
    held = [{"a": "1", "b": "x"}, {"a": "1"}, {"a": "2", "b": "x"}, {"a": "1", "b": "x", "c": "new"}]
    topics = spark.createDataFrame([(f"b{i}", "t", at(i), 3, list(h.items())) for i, h in enumerate(held)],
                                   "backup_id string, topic string, created_at timestamp, original_partition_count int, configurations array<struct<name string, value string>>")
    rows = A.captured_settings(topics).collect()
    assert len(rows) == 16 and {(r.backup_id, r.name, r.status) for r in rows if r.status != "ok"} == {
        ("b1", "b", "missing"), ("b2", "a", "differs"), *((f"b{i}", "c", "unconfirmed") for i in range(3))}


def test_settings_that_a_full_archive_lacks(spark):
    rows = archive_checks.captured_settings(spark, f"{data_root()}/sf0.01").collect()
    assert {(r.backup_id, r.topic, r.name) for r in rows if r.status != "ok"} == {("bk-00-full", "plant-telemetry-00", "compression.type")}
