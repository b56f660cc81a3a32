"""Jobs that compare copies of a log with it record by record: archives read back, and restored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.operators import contents as C
from offsetvault.operators import differences as D
from offsetvault.operators.archive import BK
from offsetvault.operators.fingerprint import day_digests
from offsetvault.operators.readings import in_range, reading
from offsetvault.operators.retention import compare_group_snapshot
from offsetvault.session import fresh_dir
from offsetvault.sources.tables import Tables

ALARM_PREFIX = "plant-alarms-"


def verify_backup_content(spark: SparkSession, folder: str, topic_prefix: str = ALARM_PREFIX, backup_suffix: str = "-full",
                          out_dir: str | None = None) -> DataFrame:
    """Failures per backup partition and gate, from the records read back out of stored objects.

    Also writes ``differing_days``, ``outside_stated_times`` (records that a restore by stated times can miss) and
    ``largest_records`` (octets, by backup partition, for the producer's request limit of a restore).
    """
    t = Tables(spark, folder)
    out = out_dir or fresh_dir(spark, "verify-content")
    scope = F.col("topic").startswith(topic_prefix) & F.col("backup_id").endswith(backup_suffix)
    segments, records = t.archive_segments.filter(scope), t.archived_records.filter(scope)
    C.objects_read(records).write.mode("errorifexists").parquet(f"{out}/objects_read")
    objects = spark.read.parquet(f"{out}/objects_read")
    log = t.log_records.filter(F.col("topic").startswith(topic_prefix))
    source = day_digests(in_range(log, reading(t.partition_offsets, "earliest")))
    partitions = segments.select(*BK).distinct()
    C.differing_days(partitions, source, C.read_back_days(records)).write.mode("errorifexists").parquet(f"{out}/differing_days")
    C.outside_stated_times(records, segments).write.mode("errorifexists").parquet(f"{out}/outside_stated_times")
    objects.groupBy(*BK).agg(F.max("largest_record").alias("octets")).write.mode("errorifexists").parquet(f"{out}/largest_records")
    gates = C.content_gates(segments, objects, spark.read.parquet(f"{out}/differing_days"), compare_group_snapshot(t.group_offsets))
    gates.write.mode("errorifexists").parquet(f"{out}/gates")
    return spark.read.parquet(f"{out}/gates")


def record_differences(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every record that a restored topic lost, repeated, moved or altered, one row for each problem.

    Writes ``compared``: every restored row with its source offset and what is wrong with it by itself.
    """
    t = Tables(spark, folder)
    out = out_dir or fresh_dir(spark, "record-differences")
    runs = t.restore_runs.drop("configurations")
    expected, restored = D.expected_records(runs, t.log_records), D.restored_rows(runs, t.restored_copies)
    D.compared_rows(expected, restored).write.mode("errorifexists").parquet(f"{out}/compared")
    problems = D.row_problems(spark.read.parquet(f"{out}/compared"))
    return problems.unionByName(D.absent_records(expected, restored, runs, t.archive_segments))
