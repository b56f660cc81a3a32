import pytest

from offsetvault.plans import archive_checks as C
from offsetvault.plans import retention as R
from tests.conftest import assert_same, data_root

CASES = [
    (C.manifest_summary, C.MANIFEST_TOTALS_SQL),
    (C.verify_objects, C.OBJECT_STATUS_SQL),
    (C.validate_archive, C.ARCHIVE_VALIDATION_SQL),
    (C.seal_check, C.REPLICA_SEAL_SQL),
    (C.checksum_inventory, C.REPLICA_INVENTORY_CHANGES_SQL),
    (C.lock_coverage, C.REPLICA_LOCKS_SQL),
    (C.archive_cost, C.TIER_COST_SQL),
    (C.verify_segments, C.SEGMENT_CONTENT_CHECK_SQL),
    (C.window_hazards, C.HAZARD_RECORDS_SQL),
    (C.inexact_segments, C.INEXACT_BOUNDS_SQL),
    (R.retention_plan, R.EARLIEST_SEGMENTS_PLAN_SQL),
    (R.ambiguous_segments, R.AMBIGUOUS_SEGMENTS_SQL),
    (R.consumer_lag, R.CONSUMER_LAG_SQL),
    (R.consumer_impact, R.CONSUMER_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_archive_and_retention_jobs_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_group_snapshot_diff_matches_oracle(spark, sf001):
    assert_same(R.compare_group_snapshot(spark, sf001), sf001, R.GROUP_SNAPSHOT_DIFF_SQL)


@pytest.mark.parametrize("job,sql", [(R.retention_forecast, R.RETENTION_FORECAST_SQL),
                                     (R.retention_check, R.RETENTION_OUTCOME_SQL),
                                     (R.backup_headroom, R.HEADROOM_SQL)],
                         ids=["retention_forecast", "retention_check", "backup_headroom"])
def test_retention_outcomes_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [(C.archive_covers, C.ARCHIVE_SPAN_SQL),
                                     (C.archive_coverage, C.COVERAGE_ROLLUP_SQL),
                                     (C.manifest_continuity, C.UNCOVERED_RANGES_SQL),
                                     (C.archive_prune_age, C.AGE_PRUNE_RANGES_SQL),
                                     (C.archive_prune_size, C.SIZE_PRUNE_SQL)],
                         ids=["archive_covers", "archive_coverage", "manifest_continuity", "archive_prune_age",
                              "archive_prune_size"])
def test_archive_spans_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replica_copy_plan_matches_oracle(spark, folder):
    path = f"{data_root()}/{folder}"
    plan = C.replica_copy_plan(spark, path)
    assert plan.count() > 0
    assert_same(plan, path, C.REPLICA_COPY_PLAN_SQL)
