"""Offloading topics against SQL, and with a damaged archive."""

import glob
import os

import pytest

from offsetvault.plans import offload
from offsetvault.plans.archive_write import archive_backup
from tests.conftest import assert_same, data_root

KEY = ["topic", "partition", "offset"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_matches_sql_and_keeps_every_record(spark, folder, tmp_path):
    folder = f"{data_root()}/{folder}"
    result = offload.offload_topics(spark, folder, out_dir=f"{tmp_path}/out")
    assert_same(result, folder, offload.OFFLOADED_TOPICS_SQL)
    log = spark.read.parquet(f"{folder}/log_records.parquet").select(KEY).distinct()
    remaining = spark.read.parquet(f"{tmp_path}/out/retention/log").select(KEY).distinct()
    archived = spark.read.parquet(f"{tmp_path}/out/archive/segments").select(KEY)
    assert log.exceptAll(remaining.union(archived).distinct()).isEmpty()
    assert log.count() - remaining.count() == sum(r.freed_records for r in result.collect())


def test_damage_blocks_only_its_topic(spark, sf0001, tmp_path):
    """Every consumer agrees and no segment is ambiguous here, so that only the archive decides."""
    agreed = [r[0] for r in spark.read.parquet(f"{sf0001}/group_offsets.parquet").select("group_id").distinct().collect()]
    archive_backup(spark, sf0001, out_dir=f"{tmp_path}")
    lower = lambda out: {r.topic: r for r in offload.lower_retention(
        spark, sf0001, f"{tmp_path}/backup-full", f"{tmp_path}/{out}", margin_ms=0, acknowledged=agreed).collect()}
    before = lower("sound")
    free = sorted(t for t, r in before.items() if r.freed_records)
    assert free
    first, *_ = sorted(glob.glob(f"{tmp_path}/backup-full/segments/topic={free[0]}/*/*/*.parquet"))
    size = os.path.getsize(first)
    with open(first, "r+b") as file:  # made-up damage: the end of the object is lost
        file.truncate(size // 2)
    after = lower("damaged")
    assert after[free[0]].blocked_by == "proven" and after[free[0]].freed_records == after[free[0]].freed_bytes == 0
    assert after[free[0]].records < before[free[0]].records
    assert {t: r for t, r in after.items() if t != free[0]} == {t: r for t, r in before.items() if t != free[0]}
