import os

from pyspark.sql import functions as F

from offsetvault.operators.fingerprint import day_digests
from offsetvault.plans.streaming import incremental_archive
from offsetvault.streaming.archiver import archived_records, log_stream, run_incremental_archive


def _whole_log_digests(log):
    return sorted(tuple(r) for r in day_digests(log).select(
        "topic", "partition", "day", "count", "first_offset", "last_offset", "sha256").collect())


def test_incremental_archive_equals_whole_log(spark, sf001):
    got = sorted(tuple(r) for r in incremental_archive(spark, sf001).collect())
    assert got == _whole_log_digests(spark.read.parquet(f"{sf001}/log_records.parquet"))


def test_restarts_and_repeated_rows_add_nothing(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = spark.read.parquet(f"{odd}/log_records.parquet")
    src = tmp_path / "in"
    # The log arrives in three overlapping files out of offset order: the last repeats rows of the first.
    parts = [log.filter(F.col("offset") % 3 == k) for k in (2, 0, 1)]
    parts.append(log.filter(F.col("offset") % 3 == 2).limit(50))
    for i, p in enumerate(parts):
        p.write.parquet(str(src / f"stage{i}"))
        for f in os.listdir(src / f"stage{i}"):
            if f.endswith(".parquet"):
                os.rename(src / f"stage{i}" / f, src / f"log_records-{i}-{f}")
    archive, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    for _ in range(3):
        run_incremental_archive(spark, log_stream(spark, str(src), max_files_per_trigger=1), archive, ckpt, 2000)
    got = sorted(tuple(r) for r in day_digests(archived_records(spark, archive)).select(
        "topic", "partition", "day", "count", "first_offset", "last_offset", "sha256").collect())
    assert got == _whole_log_digests(log)
    n = archived_records(spark, archive).count()
    assert n == log.dropDuplicates(["topic", "partition", "offset"]).count()
