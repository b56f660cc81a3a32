"""Merging stored objects: which ones, with what content, and what a merge that fails leaves."""

import pytest
from pyspark.sql import functions as F

from offsetvault.operators import compaction as CP
from offsetvault.plans import archive_write
from tests.conftest import assert_same, data_root

RECORD = ["offset", "ts_ms", "ts_type", "key", "value", "headers"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_objects(spark, folder, tmp_path):
    folder, archive = f"{data_root()}/{folder}", str(tmp_path / "out/archive")
    assert_same(archive_write.compact_archive(spark, folder, out_dir=str(tmp_path / "out")), folder, archive_write.MERGED_OBJECTS_SQL)
    before, after = spark.read.parquet(f"{archive}/manifest"), CP.current_manifest(spark, archive)
    assert after.count() * 4 < before.count()

    def records(manifest):
        """Hash of each archived record with its place."""
        files = [r.path for r in manifest.select("path").collect()]
        found = spark.read.parquet(*files).withColumn("path", F.col("_metadata.file_path")).join(manifest.select("path", "backup_id", "topic", "partition"), "path")
        return found.select("backup_id", "topic", "partition", "offset", F.xxhash64(*RECORD).alias("content"))

    old, new = records(before), records(after)
    assert old.count() == new.count() > 0 and old.exceptAll(new).isEmpty()


def ranges(rows):
    return sorted((r.start_offset, r.end_offset, r.merged, r.record_count) for r in rows.collect())
