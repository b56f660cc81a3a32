import pytest

from offsetvault.plans import archive_write as AW
from tests.conftest import assert_same


@pytest.mark.parametrize("job,sql", [(AW.archive_backup, AW.ROLLED_SEGMENTS_SQL),
                                     (AW.archive_since, AW.ROLLED_SEGMENTS_SINCE_SQL)],
                         ids=["archive_backup", "archive_since"])
def test_archive_segments_match_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_archive_round_trip_keeps_records(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from offsetvault.functions.records import user_headers
    from offsetvault.operators.readings import distinct_log, in_range, reading
    from offsetvault.sources.tables import Tables

    out = str(tmp_path / "arch")
    manifest = AW.archive_backup(spark, sf001, out_dir=out, backup_id="b1")
    stored = spark.read.parquet(f"{out}/b1/segments")
    t = Tables(spark, sf001)
    src = in_range(distinct_log(t.log_records, ["ts_ms", "ts_type", "key", "value", "headers"]),
                   reading(t.partition_offsets, "earliest"))
    back = stored.select("topic", "partition", "offset", "ts_ms", "ts_type", "key", "value",
                         user_headers(F.col("headers")).alias("headers"))
    key = ["topic", "partition", "offset"]
    j = src.alias("a").join(back.alias("b"), key, "full_outer")
    same = F.lit(True)
    for c in ("ts_ms", "ts_type", "key", "value", "headers"):
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    assert j.filter(~same).count() == 0
    assert manifest.agg(F.sum("record_count")).first()[0] == src.count()
    with pytest.raises(FileExistsError):
        AW.archive_backup(spark, sf001, out_dir=out, backup_id="b1")


def test_written_archive_verifies_and_replicates(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from offsetvault.operators import archiving as W

    out = str(tmp_path / "a")
    manifest = AW.archive_backup(spark, sf001, out_dir=out, backup_id="b")
    check = AW.verify_archive_content(spark, sf001, out_dir=str(tmp_path / "v"))
    assert {r["status"] for r in check.collect()} == {"ok"} and check.count() == manifest.count()
    rep = AW.replicate_archive(spark, sf001, out_dir=str(tmp_path / "r"))
    assert {r["status"] for r in rep.collect()} == {"ok"} and rep.count() == manifest.count()
    # A replica object damaged for the test: rows of one object rewritten with one record dropped.
    src = W.stored_records(spark, f"{out}/b")
    first = src.select("topic", "partition", "segment").orderBy("topic", "partition", "segment").first()
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(f"{out}/b/manifest").write.parquet(f"{damaged}/manifest")
    one = src.filter((F.col("topic") == first["topic"]) & (F.col("partition") == first["partition"])
                     & (F.col("segment") == first["segment"]))
    lowest = one.agg(F.min("offset")).first()[0]
    rest = src.filter(~((F.col("topic") == first["topic"]) & (F.col("partition") == first["partition"])
                        & (F.col("segment") == first["segment"])))
    rest.unionByName(one.filter(F.col("offset") != lowest + 1)).write.partitionBy("topic", "partition", "segment").parquet(
        f"{damaged}/segments")
    bad = [r for r in W.verify_archive_content(spark, damaged).collect() if r["status"] != "ok"]
    assert len(bad) == 1 and bad[0]["status"] == "count_mismatch"


def test_manifest_operators_read_a_written_archive(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from offsetvault.operators import archive as A
    from offsetvault.operators import archiving as W
    from offsetvault.operators.verify import verify_segments
    from offsetvault.sources.tables import Tables

    out, log = str(tmp_path / "a"), Tables(spark, sf0001).log_records
    written = AW.archive_backup(spark, sf0001, out_dir=out, backup_id="b")
    segments, records = written.count(), written.agg(F.sum("record_count")).first()[0]
    manifest = spark.read.parquet(f"{out}/b/manifest")
    objects = W.stored_objects(spark, f"{out}/b", "b")
    assert manifest.select("object_key").distinct().count() == segments
    assert [r["status"] for r in A.verify_objects(manifest, objects).collect()] == ["ok"] * segments
    checked = verify_segments(log, manifest).collect()
    assert len(checked) == segments and all(r["count_ok"] and r["bounds_ok"] for r in checked)
    none = Tables(spark, sf0001).archive_ranges.limit(0)
    total = A.validate_archive(manifest, none, objects, spark.read.parquet(f"{out}/b/topics")).collect()
    assert [(r["segments"], r["valid"], r["records"]) for r in total] == [(segments, segments, records)]
    assert A.segment_records(log, manifest, []).count() == records
    # A replica holds the same bytes under the same keys.
    W.replicate_archive(spark, f"{out}/b", f"{out}/replica")
    copies = W.stored_objects(spark, f"{out}/replica", "b").select("object_key", "size_bytes", "sha256")
    assert sorted(copies.collect()) == sorted(objects.select("object_key", "size_bytes", "sha256").collect())
