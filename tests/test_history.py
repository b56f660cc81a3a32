import os

import pytest
from offsetvault.operators.archive import manifest_rows
from offsetvault.plans import archive_checks, history
from tests.conftest import assert_same


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_full_history(spark, folder):
    assert_same(history.full_history(spark, folder), folder, history.FULL_HISTORY_SQL)


def test_state_as_at(spark, folder):
    assert_same(history.state_as_at(spark, folder), folder, history.KEY_STATE_SQL)


def test_prune_keeps_or_drops_every_segment(spark, folder):
    rows = archive_checks.apply_archive_prune(spark, folder).collect()
    kept = {r["object_key"] for r in rows if r["kind"] == "segment"}
    dropped = {r["object_key"] for r in archive_checks.archive_prune_size(spark, folder).collect()}
    every = {r["object_key"] for r in manifest_rows(spark.read.parquet(f"{folder}/archive_segments.parquet")).collect()}
    assert dropped and kept | dropped == every and not kept & dropped
    assert {r["object_key"] for r in rows if r["kind"] == "delete"} <= dropped


def test_restored_settings(spark, tmp_path):
    # Settings made up for the test: a repeated name, an unnamed entry, a missing and a changed value.
    entry = "array<struct<name:string,value:string>>"
    spark.createDataFrame([("b", "t", [("a", "1"), ("a", "2"), (None, "x"), ("retention.ms", "5"), ("n", None)])],
                          f"backup_id string, topic string, configurations {entry}").write.parquet(f"{tmp_path}/archive_topics.parquet")
    spark.createDataFrame([("r", "b", "t", [("a", "2"), ("retention.ms", "5"), ("more", "1")]), ("s", "b", "gone", None)],
                          f"target_topic string, backup_id string, source_topic string, configurations {entry}"
                          ).write.parquet(f"{tmp_path}/restore_runs.parquet")
    got = {tuple(r) for r in history.restored_settings(spark, str(tmp_path)).collect()}
    assert got == {("r", "a", "2", "2", True), ("r", "n", None, None, True), ("r", "retention.ms", "-1", "5", False),
                   ("r", "retention.bytes", "-1", None, False), ("s", "retention.ms", "-1", None, False),
                   ("s", "retention.bytes", "-1", None, False)}
