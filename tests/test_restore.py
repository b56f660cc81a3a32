import pytest

from offsetvault.plans import restore as R
from tests.conftest import assert_same

CASES = [
    (R.plan_windows, R.RESTORE_WINDOWS_SQL),
    (R.select_segments, R.SELECTED_SEGMENTS_SQL),
    (R.predict_window_loss, R.WINDOW_LOSS_SQL),
    (R.restore_loss_forecast, R.LOSS_FORECAST_SQL),
    (R.window_restore, R.WINDOW_RESTORE_ROWS_SQL),
    (R.full_restore, R.FULL_RESTORE_ROWS_SQL),
    (R.provenance_headers, R.PROVENANCE_SQL),
    (R.translate_offsets, R.TRANSLATED_OFFSETS_SQL),
    (R.verify_offset_mapping, R.OFFSET_MAPPING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_restore_jobs_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_reconcile_and_restore_checks_match_oracle(spark, sf001):
    from offsetvault.plans import archive_checks as C
    from offsetvault.plans import streaming as S
    from offsetvault.plans.baseline import WHOLE_LOG_DAY_FINGERPRINTS_SQL

    assert_same(R.restored_day_digests(spark, sf001), sf001, R.RESTORED_BUCKETS_SQL)
    assert_same(R.provenance_audit(spark, sf001), sf001, R.PROVENANCE_DEFECTS_SQL)
    assert_same(R.verify_restore(spark, sf001), sf001, R.RESTORE_DAYS_SQL)
    assert_same(C.reconcile_archive(spark, sf001), sf001, C.RECONCILE_DAYS_SQL)
    assert_same(S.incremental_archive(spark, sf001), sf001, WHOLE_LOG_DAY_FINGERPRINTS_SQL)


def test_full_restore_keeps_every_day_fingerprint(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from offsetvault.operators.fingerprint import restored_day_digests
    from offsetvault.operators.verify import archived_day_digests

    out = str(tmp_path / "full")
    R.full_restore(spark, sf001, out_dir=out)
    restored = spark.read.parquet(f"{out}/topics").filter(F.col("topic") == "plant-telemetry-00-restored")
    got = sorted(tuple(r) for r in restored_day_digests(restored).collect())
    seg = spark.read.parquet(f"{sf001}/archive_segments.parquet").filter(
        (F.col("backup_id") == "bk-00-full") & (F.col("topic") == "plant-telemetry-00"))
    log = spark.read.parquet(f"{sf001}/log_records.parquet")
    want = sorted(tuple(r) for r in archived_day_digests(log, seg).drop("backup_id", "topic").collect())
    assert got == want
    groups = spark.read.parquet(f"{out}/group_offsets").collect()
    assert groups and all(g["target_offset"] >= 0 for g in groups)


def test_observed_loss_equals_predicted_loss(spark, sf001):
    restored = R.window_restore(spark, sf001).groupBy("request_id").count().collect()
    forecast = {r["request_id"]: r for r in R.restore_loss_forecast(spark, sf001).collect()}
    bounds = {r["request_id"]: r["bounds"] for r in spark.read.parquet(f"{sf001}/restore_requests.parquet")
              .select("request_id", "bounds").collect()}
    counts = {r["request_id"]: r["count"] for r in restored}
    for rid, f in forecast.items():
        if bounds[rid] == "first_last":
            assert counts.get(rid, 0) == f["in_window"] - f["lost_first_last"]
        else:
            assert counts.get(rid, 0) == f["in_window"]
