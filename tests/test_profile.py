import re

import pytest

from offsetvault.plans import payloads
from offsetvault.plans import profile as P
from tests.conftest import assert_same

CASES = [
    (P.wire_frames, P.FRAMED_SCHEMA_IDS_SQL),
    (P.schema_usage, P.SCHEMA_ID_COUNTS_SQL),
    (P.late_records, P.LATE_AND_FUTURE_SQL),
    (P.offset_breaks, P.LOG_AND_RESTORE_BREAKS_SQL),
    (P.partition_profile, P.PARTITION_PROFILE_SQL),
    (P.offsets_for_time, P.FIRST_OFFSET_AT_INSTANT_SQL),
    (P.batch_fit, P.LARGEST_RECORD_BATCH_SQL),
    (P.assign_segments, P.RECORD_SEGMENT_SQL),
    (P.segment_stats, P.SEGMENT_CONTENTS_SQL),
    (P.snapshot_drift, P.READING_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_jobs_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[2:5], ids=[c[0].__name__ for c in CASES[2:5]])
def test_profile_jobs_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


def test_carries_across_small_bins(spark, sf001):
    from offsetvault.operators import profile as ops
    from offsetvault.sources.tables import Tables

    t = Tables(spark, sf001)
    assert_same(ops.late_records(t.log_records, P.NOW_MS, width=3), sf001, P.LATE_AND_FUTURE_SQL)
    assert_same(ops.offset_breaks(t.log_records, t.restored_records, width=2), sf001,
                P.LOG_AND_RESTORE_BREAKS_SQL)


def test_murmur2_known_vectors(spark):
    from pyspark.sql import functions as F

    from offsetvault.functions.murmur2 import murmur2

    df = spark.createDataFrame([(b"21",), (b"foobar",), (b"abc",), (b"",), (None,)], "k binary")
    got = [r[0] for r in df.select(murmur2(F.col("k"))).collect()]
    assert got[:3] == [-973932308, -790332482, 479470107]
    assert got[4] is None


def test_murmur2_spread_of_device_keys(spark):
    from pyspark.sql import functions as F

    from offsetvault.functions.murmur2 import key_partition

    keys = spark.range(40000).select(F.encode(F.format_string("dev-%05d", "id"), "UTF-8").alias("k"))
    counts = dict(keys.groupBy(key_partition(F.col("k"), F.lit(6)).alias("p")).count().collect())
    assert [counts[i] for i in range(6)] == [6589, 6687, 6740, 6594, 6655, 6735]


def test_late_records_report_largest_lateness(spark, sf001, tmp_path):
    out = str(tmp_path / "late")
    rows = P.late_records(spark, sf001, out_dir=out).collect()
    pad = {r["topic"]: r["max_lateness"] for r in spark.read.parquet(f"{out}/largest_lateness").collect()}
    want = {}
    for r in rows:
        if r["kind"] == "late":
            want[r["topic"]] = max(want.get(r["topic"], 0), r["lateness"])
    assert pad == want


@pytest.mark.parametrize("query", [P.wire_frames, P.schema_usage, P.partition_profile, payloads.decode_sample_check])
def test_no_shuffle_of_values(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert moved and not any(column.split("#")[0] == "value" for columns in moved for column in columns.split(", "))
